"""Streaming aggregations that update statistics as records arrive.

No watermark is set, because late records must always be counted. The state is still small:
one row per histogram bucket, or per day and source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tuneprep.defaults import MAX_OUTPUT_WORDS
from tuneprep.functions.times import utc_date
from tuneprep.operators.cleaning import clean_and_filter_records
from tuneprep.operators.report import compute_length_profile, build_report_from_profile
from tuneprep.operators.statistics import compute_stage_counts
from tuneprep.sources.datasets import write_eda_report
from tuneprep.sources.latest import LatestTable
from tuneprep.streaming.launch import start

_COUNTS_SCHEMA = "day date, source string, loaded bigint, cleaned bigint, kept bigint"


def stream_eda_report(
    records_df: DataFrame,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    max_words: int = MAX_OUTPUT_WORDS,
) -> StreamingQuery:
    """Overwrite the EDA report under ``output`` after each micro-batch.

    The report covers all records so far that passed cleaning and filtering.
    """

    def write_report(profile_df: DataFrame, _batch_id: int) -> None:
        write_eda_report(build_report_from_profile(profile_df), output)

    writer = compute_length_profile(
        clean_and_filter_records(records_df, max_words)
    ).writeStream.outputMode("complete")
    return start(
        records_df.sparkSession, writer.foreachBatch(write_report), checkpoint, interval
    )


def stream_stage_counts(
    records_df: DataFrame,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    max_words: int = MAX_OUTPUT_WORDS,
) -> StreamingQuery:
    """Upsert stage counts by source and UTC ``created_at`` date into :func:`get_daily_counts_table`."""

    def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
        table = get_daily_counts_table(updates_df.sparkSession, output)
        table.upsert(updates_df)
        table.compact_if_doubled()

    dated_df = records_df.withColumn("day", utc_date("created_at"))
    writer = compute_stage_counts(
        dated_df, ["day", "source"], max_words
    ).writeStream.outputMode("update")
    return start(
        records_df.sparkSession, writer.foreachBatch(upsert_batch), checkpoint, interval
    )


def get_daily_counts_table(spark: SparkSession, path: str) -> LatestTable:
    """Return the daily counts table. Counts only increase, so ``loaded`` serves as the row version."""
    return LatestTable(
        spark, path, _COUNTS_SCHEMA, keys=["day", "source"], version=["loaded"]
    )
