"""Read and write prepared datasets: one Parquet folder per split, plus the EDA report."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneprep.concurrency import run_concurrently
from tuneprep.defaults import SPLITS
from tuneprep.operators.report import REPORT_SCHEMA
from tuneprep.sources import filesystem, scratch

REPORT_FOLDER = "eda_stats"
CORRUPT_LINES_FOLDER = "corrupt_lines"


def validated_split_column() -> Column:
    """Return the ``split`` column, raising on unknown values so rows are not silently dropped."""
    unknown_split_error = F.raise_error(
        F.concat_ws(" ", F.lit("unknown split"), "split")
    )
    return F.when(F.col("split").isin(*SPLITS), F.col("split")).otherwise(
        unknown_split_error
    )


def write_splits(df: DataFrame, root: str, mode: str = "overwrite") -> None:
    """Write each row to the folder named by its ``split`` column; the column is not stored.

    ``df`` is fully written in one pass to a staging folder under ``root``, then the files are moved
    into the split folders. An input failure therefore leaves the existing splits intact, and no row
    can appear in two splits. ``mode`` is ``overwrite``, ``append`` or ``error``.
    """
    if mode not in ("overwrite", "append", "error"):
        raise ValueError(f"unknown mode {mode!r}")
    spark = df.sparkSession
    validated_df = df.withColumn("split", validated_split_column())

    def publish_split(staging_folder: str, split: str) -> None:
        split_folder = filesystem.join(root, split)
        empty_df = spark.createDataFrame([], df.drop("split").schema).limit(0)
        empty_df.write.mode(mode).parquet(split_folder)
        filesystem.move_files(
            spark, filesystem.join(staging_folder, f"split={split}"), split_folder
        )

    with scratch.temporary_folder(spark, "splits", parent=root) as staging_folder:
        validated_df.write.mode("append").partitionBy("split").parquet(staging_folder)
        run_concurrently(
            spark, [partial(publish_split, staging_folder, split) for split in SPLITS]
        )


def publish_splits(stored: DataFrame, root: str, mode: str = "overwrite") -> None:
    """Like :func:`write_splits`, for already materialized rows. Empty splits also get a folder."""

    def write_split(split: str) -> None:
        split_df = stored.filter(F.col("split") == split).drop("split")
        split_df.write.mode(mode).parquet(filesystem.join(root, split))

    run_concurrently(
        stored.sparkSession, [partial(write_split, split) for split in SPLITS]
    )


def read_split(
    spark: SparkSession,
    root: str,
    split: str = "train",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Load one split by name, reading only its folder and only the given columns."""
    df = spark.read.parquet(
        _get_split_folder(spark, root, split), recursiveFileLookup=True
    )
    return df.select(*columns) if columns else df


def read_splits(spark: SparkSession, root: str) -> DataFrame:
    """Load and union all splits, adding the split name as a leading ``split`` column."""
    reader = spark.read.schema(read_split(spark, root).schema).option(
        "recursiveFileLookup", True
    )
    split_dfs = [
        reader.parquet(_get_split_folder(spark, root, split)).select(
            F.lit(split).alias("split"), "*"
        )
        for split in SPLITS
    ]
    return reduce(DataFrame.unionByName, split_dfs)


def write_eda_report(report_df: DataFrame, root: str, mode: str = "overwrite") -> None:
    """Write the single-row EDA report as one JSON line."""
    json_line = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    report_df.select(json_line).write.mode(mode).text(
        filesystem.join(root, REPORT_FOLDER)
    )


def read_eda_report(spark: SparkSession, root: str) -> DataFrame:
    """Load the report written by :func:`write_eda_report`."""
    folder = filesystem.join(root, REPORT_FOLDER)
    return spark.read.schema(REPORT_SCHEMA).json(folder, mode="FAILFAST")


def _get_split_folder(spark: SparkSession, root: str, split: str) -> str:
    if split not in SPLITS:
        raise ValueError(f"unknown split {split!r}; choose from {', '.join(SPLITS)}")
    folder = filesystem.join(root, split)
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(
            f"split {split!r} has not been written: there is no {folder}"
        )
    return folder
