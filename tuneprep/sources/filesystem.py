"""Path and small-file utilities for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


def join(root: str, *parts: str) -> str:
    """Append segments to a path or URI, ignoring trailing slashes on ``root``."""
    return "/".join([root.rstrip("/"), *parts])


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified, percent-encoded URI."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_bytes(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read an entire file, raising ``ValueError`` if it exceeds ``max_bytes``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    size = fs.getFileStatus(hadoop_path).getLen()
    if size > max_bytes:
        raise ValueError(f"{path} has {size} bytes; at most {max_bytes} are expected")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(bytearray(content))


def list_numeric_suffixes(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the numeric suffixes of the entries in ``folder`` named ``<prefix><number>``."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries)
    return [int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)]


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the files in ``source``, if it exists, into ``target`` on the same file system."""
    fs, source_path = get_filesystem_and_path(spark, source)
    for entry in fs.listStatus(source_path) if fs.exists(source_path) else []:
        _, target_path = get_filesystem_and_path(
            spark, join(target, entry.getPath().getName())
        )
        if not fs.rename(entry.getPath(), target_path):
            raise OSError(f"cannot move {entry.getPath()} to {target}")
