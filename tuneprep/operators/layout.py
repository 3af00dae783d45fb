"""Helpers for controlling partitioning, broadcast joins and expression evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneprep.cluster import get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 * 2**20
MAX_BROADCAST_ROWS = 2**20


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition rows evenly across all cores by a unique or nearly unique key.

    Spark sizes partitions by bytes, which limits parallelism for CPU-heavy work such as generation.
    The key is rehashed so that an earlier shuffle on the same key is not reused and coalesced.
    """
    spark = df.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, F.xxhash64(key))


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` to use all cores, unless there are already more partitions than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() > num_cores else df.repartition(num_cores, key)
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Measure the JSON size of ``df`` and add a broadcast hint if it is at most ``max_bytes``."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size_bytes <= max_bytes else df


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a numeric table if its known row bound, ``max_rows``, is small enough."""
    return F.broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else df


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate its expensive expression only once per row.

    The optimizer inlines a column's expression into downstream filters and Python UDFs, where it is
    recomputed. Wrapping it in a single-row generator acts as an optimization barrier.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
