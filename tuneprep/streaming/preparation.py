"""Streaming jobs that prepare and tokenize incoming records.

Splits are assigned by record content, so both jobs are stateless and records are never reassigned.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tuneprep.concurrency import run_concurrently
from tuneprep.defaults import CONTEXT_LENGTH, MAX_OUTPUT_WORDS, SPLITS
from tuneprep.models.vocabulary import Vocabulary
from tuneprep.operators.cleaning import clean_and_filter_records
from tuneprep.operators.formatting import format_training_text
from tuneprep.operators.parsing import parse_lines
from tuneprep.operators.splits import filter_split, stable_split
from tuneprep.operators.tokens import tokenize, truncate_tokens
from tuneprep.plans.prepare import (
    select_corrupt_rows,
    select_prepared_rows,
    route_records,
)
from tuneprep.sources import filesystem
from tuneprep.sources.datasets import CORRUPT_LINES_FOLDER
from tuneprep.streaming.launch import start

_SEQUENCES_SCHEMA = (
    "record_id bigint, split string, input_ids array<int>, truncated boolean"
)

log = logging.getLogger(__name__)


def stream_prepare_dataset(
    lines_df: DataFrame,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    max_words: int = MAX_OUTPUT_WORDS,
) -> StreamingQuery:
    """Parse a stream of ``line_id, line`` and add the records to the split folders under ``output``.

    Malformed lines go to ``corrupt_lines/``. Each micro-batch writes its own subfolder in all four
    output folders and overwrites it on retry, which makes the writes idempotent.
    """
    routed = route_records(
        parse_lines(lines_df.select("line_id", "line")), stable_split, max_words
    )
    writer = routed.writeStream.foreachBatch(partial(_write_routed_batch, output))
    return start(lines_df.sparkSession, writer, checkpoint, interval)


def stream_tokenize_records(
    records_df: DataFrame,
    vocabulary: Vocabulary,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    max_words: int = MAX_OUTPUT_WORDS,
    max_len: int = CONTEXT_LENGTH,
) -> StreamingQuery:
    """Append ``record_id, split, input_ids, truncated`` for each retained record to a Parquet table."""
    sequences_df = (
        clean_and_filter_records(records_df, max_words)
        .transform(stable_split)
        .transform(format_training_text, vocabulary.eos_token)
        .transform(tokenize, vocabulary)
        .transform(truncate_tokens, max_len=max_len)
        .select("record_id", "split", "input_ids", "truncated")
    )
    writer = sequences_df.writeStream.format("parquet").option("path", output)
    return start(records_df.sparkSession, writer, checkpoint, interval)


def read_token_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Read the token sequences committed by :func:`stream_tokenize_records`."""
    return spark.read.schema(_SEQUENCES_SCHEMA).parquet(path)


def _write_routed_batch(output: str, routed: DataFrame, batch_id: int) -> None:
    def write_batch(folder_name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(
            filesystem.join(output, folder_name, f"batch={batch_id}")
        )

    routed.persist()
    try:
        # count() materializes the cache, so the four writes do not each reparse the lines.
        log.info("Batch %d has %d lines", batch_id, routed.count())
        prepared_df = select_prepared_rows(routed, "line_id")
        write_tasks = [
            partial(write_batch, split, filter_split(prepared_df, split).drop("split"))
            for split in SPLITS
        ]
        write_tasks.append(
            partial(
                write_batch,
                CORRUPT_LINES_FOLDER,
                select_corrupt_rows(routed, "line_id"),
            )
        )
        run_concurrently(routed.sparkSession, write_tasks)
    finally:
        routed.unpersist()
