"""Intermediate tables in shared scratch storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tuneprep.cluster import is_local
from tuneprep.sources import filesystem
from tuneprep.sources.tables import save_table


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tuneprep-"))
    return sc.getCheckpointDir()


def create_scratch_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> str:
    """Create an empty folder that is deleted when the application exits.

    ``parent`` defaults to the shared checkpoint directory.
    """
    path = filesystem.join(
        parent or get_checkpoint_dir(spark), f"tuneprep-{label}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = filesystem.get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, truncating its lineage."""
    return save_table(df, create_scratch_folder(df.sparkSession, label))


@contextmanager
def temporary_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a folder from :func:`create_scratch_folder` and delete it when the context exits."""
    folder = create_scratch_folder(spark, label, parent)
    try:
        yield folder
    finally:
        fs, hadoop_path = filesystem.get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_materialization(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the context exits. Use for large data."""
    with temporary_folder(df.sparkSession, label) as folder:
        yield save_table(df, folder, partition_by)
