"""Helpers to read the corpus and materialize intermediate tables that survive executor loss."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tuneprep.cluster import get_shuffle_partitions
from tuneprep.sources import filesystem, scratch

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_SCAN_BYTES = 4 * 2**20


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from ``input_dir``."""
    return spark.read.parquet(filesystem.join(input_dir, f"{name}.parquet"))


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning it if it is too small to give each core a scan task."""
    documents = read_input(spark, input_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = filesystem.get_size_bytes(
        spark, filesystem.join(input_dir, "documents.parquet")
    )
    if size_bytes < num_cores * _MIN_SCAN_BYTES:
        return documents.repartition(num_cores, "doc_id")
    return documents


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows that executors can read without a Python worker."""
    path = filesystem.join(scratch.create_scratch_folder(spark, "rows"), "rows.json")
    filesystem.write_bytes(spark, path, "\n".join(map(json.dumps, rows)).encode())
    return spark.read.schema(schema).json(path)


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each write in this block as soon as it commits."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in shared scratch storage and return a DataFrame that reads it back."""
    with eager_shuffle_cleanup(df.sparkSession):
        return scratch.materialize(df, label)


class Workspace(ExitStack):
    """Context manager for temporary tables in shared scratch storage, cleaned up on exit."""

    def store(self, df: DataFrame, label: str) -> DataFrame:
        with eager_shuffle_cleanup(df.sparkSession):
            return self.enter_context(scratch.temporary_materialization(df, label))


def text_rank() -> Column:
    """Return the tie-breaker for rows with the same ``doc_id``; the lowest-ranked row is kept."""
    return F.xxhash64("text")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, partitioned and sorted by ``doc_id``.

    Joins on the id need no further shuffle of the texts, and a retried task sees the same rows in
    the same order.
    """
    spark = docs.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    row_num_col = "_" * max(map(len, docs.columns)) + "place"
    return (
        docs.filter(F.isnotnull("doc_id"))
        .repartition(num_partitions, "doc_id")
        .withColumn(
            row_num_col,
            F.count("*").over(_cumulative_window(["doc_id"], [text_rank()])),
        )
        .filter(F.col(row_num_col) == 1)
        .drop(row_num_col)
    )


def with_running_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running sum of ``value``, grouped by ``per`` and ordered by ``order_by``.

    Rows are range-partitioned, so a large group is spread over many tasks. Only one subtotal per
    partition and group is carried forward. The partitioned rows are materialized because range
    boundaries are sampled and could change on recomputation.
    """
    partitioned = df.repartitionByRange(*per, *order_by)
    group_key = F.struct(F.lit(0).alias("_all"), *per)
    helper_cols = {
        "_range": F.spark_partition_id(),
        "_group": group_key,
        "_value": value,
    }
    materialized = store(partitioned.withColumns(helper_cols), "ranges")

    keys = ["_group", "_range"]
    subtotals = materialized.groupBy(*keys).agg(F.sum("_value").alias("total"))
    preceding_sum = F.sum("total").over(
        _cumulative_window(["_group"], ["_range"])
    ) - F.col("total")
    offsets = subtotals.select(*keys, preceding_sum.alias("_before"))

    running_sum = F.col("_before") + F.sum("_value").over(
        _cumulative_window(keys, order_by)
    )
    return materialized.join(offsets, keys).select(
        *df.columns, running_sum.alias(output_col)
    )


def _cumulative_window(partition_by: Sequence[str], order_by: Sequence[Column | str]):
    window_spec = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
