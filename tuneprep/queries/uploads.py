"""Queries for validating and converting uploaded JSON files."""

from pyspark.sql import DataFrame, SparkSession

from tuneprep.operators.parsing import validate_uploads
from tuneprep.plans import uploads
from tuneprep.sources import scratch
from tuneprep.sources.tables import load_table


def validate_json_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each upload's validation status and its counts of parsed and incomplete records."""
    validated_df = validate_uploads(load_table(spark, sf_dir, "raw_json_files"))
    return validated_df.select("file_id", "status", "n_records", "n_incomplete")


def convert_arrays_to_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the valid uploads to JSON Lines and return the written records."""
    files_df = load_table(spark, sf_dir, "raw_json_files")
    return uploads.convert_arrays_to_lines(
        files_df, scratch.create_scratch_folder(spark, "lines")
    )
