"""Read and write Parquet tables using explicit schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tuneprep.defaults import FILES_PER_BATCH
from tuneprep.schemas import TABLE_SCHEMAS
from tuneprep.sources import filesystem


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` with the schema declared for ``table_name``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def load_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from a folder of tables."""
    return read_table(
        spark, filesystem.join(folder, f"{table_name}.parquet"), table_name
    )


def stream_table(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files arriving at ``path`` with the schema declared for ``table_name``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist."""
    if filesystem.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema).limit(0)


def filter_new_rows(df: DataFrame, path: str, join_key: str) -> DataFrame:
    """Anti-join ``df`` against the table at ``path``, or return all rows if it does not exist.

    Appending only these rows makes the append idempotent, even after a partial write.
    """
    spark = df.sparkSession
    if not filesystem.exists(spark, path):
        return df
    return df.join(
        spark.read.schema(df.select(join_key).schema).parquet(path),
        join_key,
        "left_anti",
    )
