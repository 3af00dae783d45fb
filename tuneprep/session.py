"""SparkSession setup for the CLI, and distribution of this package to Python workers."""

import io
import threading
import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from tuneprep.sources import filesystem, scratch

_WORKER_ARCHIVE_NAME = "tuneprep-workers.zip"
_WORKER_ARCHIVE_LOCK = threading.Lock()
_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Jobs run many short queries per session. These three settings cut planning and codegen time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def create_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and parallelism default to ``spark-submit``'s."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SPARK_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    package_path = Path(__file__).parent
    submitted_as_archive = not package_path.is_dir()
    with _WORKER_ARCHIVE_LOCK:
        if submitted_as_archive or any(
            f.endswith(_WORKER_ARCHIVE_NAME) for f in spark.sparkContext.listFiles
        ):
            return
        archive_path = filesystem.join(
            scratch.create_scratch_folder(spark, "package"), _WORKER_ARCHIVE_NAME
        )
        filesystem.write_bytes(spark, archive_path, _zip_package(package_path))
        spark.sparkContext.addPyFile(filesystem.to_uri(spark, archive_path))


def _zip_package(package_path: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(package_path.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_path.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
