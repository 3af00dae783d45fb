"""Streaming query startup. Every job resumes from its checkpoint without data loss or duplicates."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tuneprep.cluster import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions

_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None,
    state_on_disk: bool = False,
) -> StreamingQuery:
    """Start a streaming query that triggers every ``interval``, e.g. "1 minute".

    If ``interval`` is None, the query processes all available data and stops.

    A query copies the session config at startup, so defaults for unset keys are applied only while
    it starts and are then unset again.
    """
    defaults = {SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark))}
    if state_on_disk:
        defaults |= _ROCKSDB_STATE_STORE_CONFIG
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
