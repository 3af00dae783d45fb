"""Preparation job: convert raw JSON into train, validation and test splits and an EDA report."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneprep.concurrency import run_concurrently
from tuneprep.defaults import MAX_OUTPUT_WORDS, SPLITS
from tuneprep.operators import cleaning
from tuneprep.operators.formatting import add_prompt_text, select_training_columns
from tuneprep.operators.report import SUMMARY_SECTION, build_eda_report
from tuneprep.operators.splits import random_split, stable_split
from tuneprep.schemas import LENGTH_COLUMNS
from tuneprep.sources import datasets, filesystem, scratch
from tuneprep.sources.json_files import read_json_lines, read_json_records
from tuneprep.sources.tables import save_table

CORRUPT = "corrupt"

Splitter = Callable[[DataFrame], DataFrame]

log = logging.getLogger(__name__)


class NoRecordsError(ValueError):
    """Raised when no records remain after filtering. Existing output is left unchanged."""


@dataclass(frozen=True)
class PreparationCounts:
    """Row counts for each preparation stage. ``loaded`` excludes corrupt lines."""

    corrupt: int
    loaded: int
    cleaned: int
    kept: int
    splits: dict[str, int]


def prepare_dataset(
    spark: SparkSession,
    source: str,
    output: str,
    splitter: Splitter = random_split,
    max_words: int = MAX_OUTPUT_WORDS,
) -> PreparationCounts:
    """Prepare JSON array files, overwriting the splits and the report under ``output``.

    These files are not splittable, which produces many tiny tasks and a few very large ones.
    Records are rebalanced after split assignment, which depends on the original row order, and
    before word counts are computed.
    """

    def split_and_rebalance(records: DataFrame) -> DataFrame:
        return splitter(records).hint("rebalance")

    return _run_preparation(
        read_json_records(spark, source), output, split_and_rebalance, max_words
    )


def prepare_dataset_from_lines(
    spark: SparkSession,
    source: str,
    output: str,
    splitter: Splitter = stable_split,
    max_words: int = MAX_OUTPUT_WORDS,
) -> PreparationCounts:
    """Prepare JSON Lines files, quarantining corrupt lines verbatim in ``corrupt_lines/``."""
    return _run_preparation(read_json_lines(spark, source), output, splitter, max_words)


def export_rejected_records(
    records: DataFrame, output: str, max_words: int = MAX_OUTPUT_WORDS
) -> DataFrame:
    """Overwrite ``output`` with the raw rejected records and their reasons; return the table."""
    return save_table(cleaning.get_rejected_records(records, max_words), output)


def route_records(raw: DataFrame, splitter: Splitter, max_words: int) -> DataFrame:
    """Clean each row, then add word counts and a ``destination`` (split or rejection reason)."""
    reason = cleaning.rejection_reason(too_long=F.col("output_len") > max_words)
    destination = F.coalesce(reason, datasets.validated_split_column())
    if "corrupt_line" in raw.columns:
        destination = F.when(F.col("corrupt_line").isNotNull(), CORRUPT).otherwise(
            destination
        )
    return (
        raw.transform(cleaning.trim_fields)
        .transform(cleaning.fill_missing_input)
        .transform(splitter)
        .transform(cleaning.add_length_features)
        .withColumn("destination", destination)
        .drop("split")
    )


def select_prepared_rows(routed: DataFrame, *extra_columns: str) -> DataFrame:
    """Format rows routed to a split; select ``extra_columns``, ``split`` and training columns."""
    valid_rows = routed.filter(F.col("destination").isin(*SPLITS))
    formatted = add_prompt_text(valid_rows.withColumnRenamed("destination", "split"))
    return select_training_columns(formatted, keep=[*extra_columns, "split"])


def select_corrupt_rows(routed: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns`` and ``corrupt_line`` from the rows marked as corrupt."""
    return routed.filter(F.col("destination") == CORRUPT).select(
        *extra_columns, "corrupt_line"
    )


def _run_preparation(
    raw: DataFrame, output: str, splitter: Splitter, max_words: int
) -> PreparationCounts:
    """Parse, count words and assign splits once, then write all outputs from a staging table.

    The table is partitioned by destination: each split reads only its own partition, the report
    reads only the length columns, and the counts come from file footers.
    """
    with scratch.temporary_materialization(
        route_records(raw, splitter, max_words), "routed", ["destination"]
    ) as staged:
        counts = _compute_preparation_counts(staged)
        log.info(
            "Loaded %d, cleaned %d, kept %d", counts.loaded, counts.cleaned, counts.kept
        )
        if not counts.kept:
            raise NoRecordsError(
                f"none of {counts.loaded} records is kept; {output} is unchanged"
            )

        prepared = select_prepared_rows(staged)
        writes = [
            partial(datasets.publish_splits, prepared, output),
            partial(_write_report, prepared, output),
        ]
        if "corrupt_line" in raw.columns:
            log.info("Setting %d corrupt lines aside", counts.corrupt)
            writes.append(
                partial(_write_corrupt_lines, select_corrupt_rows(staged), output)
            )
        elif filesystem.exists(raw.sparkSession, _corrupt_lines_folder(output)):
            writes.append(
                partial(_write_corrupt_lines, staged.select(F.lit("")).limit(0), output)
            )
        run_concurrently(raw.sparkSession, writes)
    log.info("Split sizes: %s", counts.splits)
    return counts


def _compute_preparation_counts(routed: DataFrame) -> PreparationCounts:
    destination_counts = dict(routed.groupBy("destination").count().collect())
    corrupt_count = destination_counts.pop(CORRUPT, 0)
    split_counts = {name: destination_counts.get(name, 0) for name in SPLITS}
    kept_count = sum(split_counts.values())
    cleaned_count = kept_count + destination_counts.get(cleaning.TOO_LONG, 0)
    return PreparationCounts(
        corrupt_count,
        sum(destination_counts.values()),
        cleaned_count,
        kept_count,
        split_counts,
    )


def _corrupt_lines_folder(output: str) -> str:
    return filesystem.join(output, datasets.CORRUPT_LINES_FOLDER)


def _write_corrupt_lines(lines: DataFrame, output: str) -> None:
    lines.write.mode("overwrite").text(_corrupt_lines_folder(output))


def _write_report(prepared: DataFrame, output: str) -> None:
    """Write the EDA report and log its length summary."""
    datasets.write_eda_report(build_eda_report(prepared), output)
    summary = datasets.read_eda_report(prepared.sparkSession, output).first()[
        SUMMARY_SECTION
    ]
    for column in LENGTH_COLUMNS:
        values = (
            f"{statistic} {summary[column][index]}"
            for index, statistic in sorted(summary.summary.items())
        )
        log.info("%s: %s", column, ", ".join(values))
