"""Streaming jobs that serve generation requests and track the latest model completions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tuneprep.defaults import STOP_TEXT
from tuneprep.models.sampling import NextTokenModel
from tuneprep.models.vocabulary import Vocabulary
from tuneprep.operators.completions import get_latest_responses
from tuneprep.operators.requests import answer_requests, validate_requests
from tuneprep.sources.latest import LatestTable
from tuneprep.streaming.launch import start

_ANSWERS_SCHEMA = "request_id bigint, status string, prompt_tokens int, new_ids array<int>, response string"
_LATEST_COMPLETIONS_SCHEMA = (
    "prompt_id bigint, output_id bigint, finished_at timestamp, response string"
)


def stream_answer_requests(
    requests_df: DataFrame,
    served_models_df: DataFrame,
    models: Mapping[str, NextTokenModel],
    vocabulary: Vocabulary,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one row per request to a Parquet table, even with duplicate or late deliveries.

    The table is partitioned by status: responses are in ``status=ok/`` and each rejection reason has
    its own partition. The deduplication state retains every request id, in RocksDB rather than on
    the heap.
    """
    responses_df = answer_requests(
        validate_requests(requests_df, served_models_df), models, vocabulary
    )
    writer = (
        responses_df.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", output)
    )
    return start(
        requests_df.sparkSession, writer, checkpoint, interval, state_on_disk=True
    )


def read_answers(spark: SparkSession, path: str) -> DataFrame:
    """Read the responses and rejected requests committed by :func:`stream_answer_requests`."""
    responses_df = spark.read.schema(_ANSWERS_SCHEMA).parquet(path)
    return responses_df.select(
        "request_id", "status", "prompt_tokens", "new_ids", "response"
    )


def stream_latest_completions(
    model_outputs_df: DataFrame,
    vocabulary: Vocabulary,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    stop_text: str = STOP_TEXT,
) -> StreamingQuery:
    """Upsert each prompt's latest valid completion into :func:`get_latest_completions_table`.

    The output table is the only state. Each micro-batch appends its latest row per prompt without
    looking up existing rows; older completions that arrive late are discarded on read.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table = get_latest_completions_table(batch_df.sparkSession, output)
        table.upsert(
            get_latest_responses(batch_df, vocabulary, stop_text).drop("model")
        )
        table.compact_if_doubled()

    writer = model_outputs_df.writeStream.foreachBatch(upsert_batch)
    return start(model_outputs_df.sparkSession, writer, checkpoint, interval)


def get_latest_completions_table(spark: SparkSession, path: str) -> LatestTable:
    """Return the table holding the latest completion for each prompt."""
    return LatestTable(
        spark,
        path,
        _LATEST_COMPLETIONS_SCHEMA,
        ["prompt_id"],
        ["finished_at", "output_id"],
    )
