"""Ingestion jobs for uploaded JSON files, given as ``file_id, path, uploaded_at, content``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneprep.defaults import MAX_OUTPUT_WORDS
from tuneprep.operators.cleaning import clean_and_filter_records
from tuneprep.operators.formatting import add_prompt_text, select_training_columns
from tuneprep.operators.layout import broadcast_if_small
from tuneprep.operators.parsing import explode_records, is_valid_upload, parse_uploads
from tuneprep.operators.splits import stable_split
from tuneprep.schemas import PREPARED_SCHEMA
from tuneprep.sources import filesystem, scratch
from tuneprep.sources.json_files import write_json_lines
from tuneprep.sources.latest import LatestTable
from tuneprep.sources.tables import filter_new_rows, read_table_or_empty

LINES_FOLDER = "lines"
RECORDS_FOLDER = "records"
REJECTED_FOLDER = "rejected_uploads"
SEEN_FOLDER = "seen_uploads"
LATEST_UPLOADS_FOLDER = "winners"

_UPLOAD_COLUMNS = ("path", "file_id", "uploaded_at")
_VERSION_COLUMNS = ("uploaded_at", "file_id")
_RECORDS_SCHEMA = (
    f"path string, file_id bigint, split string, {PREPARED_SCHEMA}, load int"
)
_LATEST_UPLOADS_SCHEMA = "path string, uploaded_at timestamp, file_id bigint, load int"

log = logging.getLogger(__name__)


def convert_arrays_to_lines(uploads: DataFrame, output: str) -> DataFrame:
    """Convert valid uploads to JSON Lines in ``lines/`` and return the written records.

    Each line includes ``file_id`` and ``ordinal`` for lineage. Invalid uploads are listed with
    their status in ``rejected_uploads/``. Both folders are overwritten.
    """
    with scratch.temporary_materialization(parse_uploads(uploads), "uploads") as parsed:
        _select_rejected_uploads(parsed).write.mode("overwrite").parquet(
            filesystem.join(output, REJECTED_FOLDER)
        )
        records = explode_records(
            parsed.filter(is_valid_upload()).select("file_id", "records")
        )
        return write_json_lines(records, filesystem.join(output, LINES_FOLDER))


def refresh_splits(
    uploads: DataFrame, root: str, max_words: int = MAX_OUTPUT_WORDS
) -> int:
    """Merge uploads into the splits under ``root`` and return the number of changed paths.

    The latest valid upload for a path replaces all its records, so loads are idempotent and
    order-independent. Invalid uploads replace nothing and are listed in ``rejected_uploads/``.

    Already processed uploads are not parsed, and existing records are neither read nor rewritten.
    New records go to a new partition and become visible once ``winners/`` references their upload
    and that partition. Uploads are marked as seen last, so rerunning completes an interrupted load.
    """
    seen_path, rejected_path = (
        filesystem.join(root, name) for name in (SEEN_FOLDER, REJECTED_FOLDER)
    )
    if filesystem.exists(uploads.sparkSession, seen_path):
        new_file_ids = filter_new_rows(uploads.select("file_id"), seen_path, "file_id")
        uploads = uploads.join(broadcast_if_small(new_file_ids), "file_id", "left_semi")

    with scratch.temporary_materialization(parse_uploads(uploads), "uploads") as parsed:
        if parsed.isEmpty() and filesystem.exists(uploads.sparkSession, seen_path):
            return 0
        new_rejections = filter_new_rows(
            _select_rejected_uploads(parsed), rejected_path, "file_id"
        )
        new_rejections.write.mode("append").parquet(rejected_path)
        valid_uploads = parsed.filter(is_valid_upload()).select(
            *_UPLOAD_COLUMNS, "records"
        )
        existing_uploads = _get_latest_uploads_table(uploads.sparkSession, root).read()
        with scratch.temporary_materialization(
            _filter_newer_uploads(valid_uploads, existing_uploads), "winners"
        ) as latest_uploads:
            if changed_count := latest_uploads.count():
                records = explode_records(
                    valid_uploads.join(latest_uploads, "file_id", "left_semi")
                )
                prepared = add_prompt_text(
                    stable_split(clean_and_filter_records(records, max_words))
                )
                rows = select_training_columns(
                    prepared, keep=["path", "file_id", "split"]
                )
                _commit_load(root, latest_uploads, rows)
        parsed.select("file_id").write.mode("append").parquet(seen_path)
    log.info("Replaced the records of %d paths in %s", changed_count, root)
    return changed_count


def read_refreshed_splits(spark: SparkSession, root: str) -> DataFrame:
    """Read current :func:`refresh_splits` output: ``path, file_id, split`` and training columns."""
    records = read_table_or_empty(
        spark, filesystem.join(root, RECORDS_FOLDER), _RECORDS_SCHEMA
    )
    latest_uploads = _get_latest_uploads_table(spark, root).read()
    pruned_records = records.filter(
        F.col("load") >= (latest_uploads.agg(F.min("load")).first()[0] or 0)
    )
    current_records = pruned_records.join(
        latest_uploads, ["file_id", "load"], "left_semi"
    )
    return current_records.select(*records.drop("load").columns)


def compact_refreshed_splits(spark: SparkSession, root: str) -> list[str]:
    """Compact current records into one partition so readers no longer scan superseded rows.

    Returns the obsolete folders for the caller to delete. Safe to interrupt at any point, but
    must not run concurrently with a load.
    """
    previous_loads = sorted(_list_load_numbers(spark, root))
    latest_uploads_table = _get_latest_uploads_table(spark, root)
    with scratch.temporary_materialization(
        latest_uploads_table.read(), "winners"
    ) as latest_uploads:
        _commit_load(root, latest_uploads, read_refreshed_splits(spark, root))
    return [
        *(_load_folder(root, load_number) for load_number in previous_loads),
        latest_uploads_table.compact(),
    ]


def _select_rejected_uploads(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~is_valid_upload()).select(*_UPLOAD_COLUMNS, "status")


def _get_latest_uploads_table(spark: SparkSession, root: str) -> LatestTable:
    """Return the table tracking each path's latest upload (even if empty) and its load number."""
    folder = filesystem.join(root, LATEST_UPLOADS_FOLDER)
    return LatestTable(
        spark, folder, _LATEST_UPLOADS_SCHEMA, ["path"], [*_VERSION_COLUMNS, "load"]
    )


def _filter_newer_uploads(uploads: DataFrame, existing_uploads: DataFrame) -> DataFrame:
    """Return each path's latest upload if newer than any existing one. Ties go to the higher ID."""
    candidates = uploads.groupBy("path").agg(
        F.max(F.struct(*_VERSION_COLUMNS)).alias("new")
    )
    return (
        candidates.join(
            existing_uploads.select("path", F.struct(*_VERSION_COLUMNS).alias("old")),
            "path",
            "left",
        )
        .filter(F.col("old").isNull() | (F.col("new") > F.col("old")))
        .select("path", "new.*")
    )


def _commit_load(root: str, latest_uploads: DataFrame, records: DataFrame) -> None:
    load_number = max(_list_load_numbers(records.sparkSession, root), default=0) + 1
    records.write.parquet(_load_folder(root, load_number))
    _get_latest_uploads_table(records.sparkSession, root).upsert(
        latest_uploads.withColumn("load", F.lit(load_number))
    )


def _list_load_numbers(spark: SparkSession, root: str) -> list[int]:
    return filesystem.list_numeric_suffixes(
        spark, filesystem.join(root, RECORDS_FOLDER), "load="
    )


def _load_folder(root: str, load_number: int) -> str:
    return filesystem.join(root, RECORDS_FOLDER, f"load={load_number}")
