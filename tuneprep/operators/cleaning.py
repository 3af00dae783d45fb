"""Cleaning, word counts and length filtering. Other columns pass through; nothing is shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneprep.defaults import MAX_OUTPUT_WORDS
from tuneprep.functions.text import exceeds_words, has_content, word_count
from tuneprep.schemas import FIELDS, REQUIRED_FIELDS

BLANK_INSTRUCTION = "blank_instruction"
BLANK_OUTPUT = "blank_output"
TOO_LONG = "too_long"


def drop_blank_required(
    df: DataFrame, cols: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Drop rows where any of ``cols`` is null, empty or only spaces."""
    for name in cols:
        df = df.filter(has_content(name))
    return df


def trim_fields(df: DataFrame, cols: Sequence[str] = FIELDS) -> DataFrame:
    """Trim leading and trailing spaces. Tabs and newlines are kept because they matter in code."""
    return df.withColumns({name: F.trim(name) for name in cols})


def fill_missing_input(df: DataFrame, col: str = "input", value: str = "") -> DataFrame:
    """Fill nulls in ``col`` so downstream steps see a single representation of missing input."""
    return df.withColumn(col, F.coalesce(col, F.lit(value)))


def clean_records(records: DataFrame) -> DataFrame:
    """Drop records with a blank instruction or output, trim fields and fill null inputs."""
    return fill_missing_input(trim_fields(drop_blank_required(records)))


def add_length_features(df: DataFrame, cols: Sequence[str] = FIELDS) -> DataFrame:
    """Add each column's word count as ``<column>_len``."""
    return df.withColumns({f"{name}_len": word_count(name) for name in cols})


def filter_max_length(
    df: DataFrame, col: str = "output", max_words: int = MAX_OUTPUT_WORDS
) -> DataFrame:
    """Keep the rows whose text in ``col`` has at most ``max_words`` words."""
    return df.filter(~exceeds_words(col, max_words))


def clean_and_filter_records(
    records: DataFrame, max_words: int = MAX_OUTPUT_WORDS
) -> DataFrame:
    """Clean raw records, drop those whose output exceeds ``max_words`` and add word counts."""
    return add_length_features(
        filter_max_length(clean_records(records), max_words=max_words)
    )


def rejection_reason(too_long: Column) -> Column:
    """Return the first reason :func:`clean_and_filter_records` drops a record, or null if valid."""
    return (
        F.when(~has_content("instruction"), BLANK_INSTRUCTION)
        .when(~has_content("output"), BLANK_OUTPUT)
        .when(too_long, TOO_LONG)
    )


def get_rejected_records(
    records: DataFrame, max_words: int = MAX_OUTPUT_WORDS
) -> DataFrame:
    """Return rejected records with their original values, plus ``reason`` and ``output_len``."""
    reason = rejection_reason(too_long=exceeds_words("output", max_words))
    annotated = records.withColumns(
        {"reason": reason, "output_len": word_count("output")}
    )
    return annotated.filter(F.col("reason").isNotNull())
