"""Parse instruction records from a JSON string column containing single lines or whole uploads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneprep.functions.exact_json import parse_exact_records
from tuneprep.functions.strict_json import (
    first_non_whitespace_char,
    may_be_reserialized,
    parse_single_value,
)
from tuneprep.operators.layout import with_column_once
from tuneprep.schemas import FIELDS, RECORD_SCHEMA

# Statuses of uploads that can be parsed without data loss.
VALID_STATUSES = ("ok", "single_object")

_RECORD_TYPE = f"struct<{RECORD_SCHEMA}>"
_RECORD_ARRAY_TYPE = f"array<{_RECORD_TYPE}>"


def parse_lines(lines_df: DataFrame, col: str = "line") -> DataFrame:
    """Replace a JSON Lines column with the three parsed record fields and ``corrupt_line``.

    Blank lines are skipped. A line that is not exactly one JSON object yields a row with null
    fields and the raw text in ``corrupt_line``. Supports streaming DataFrames.
    """
    line = F.col(col)
    parsed_df = _parse(
        lines_df.filter(line.rlike(r"[^ \t]")),
        line,
        F.array(parse_single_value(line, _RECORD_TYPE)),
    )
    fallback_records = F.when(
        F.col("_exact.status") == "single_object", F.col("_exact.records")
    )
    record = F.get(F.coalesce("_ordinary", fallback_records), 0)
    fields = [record[name].alias(name) for name in FIELDS]
    corrupt_line = F.when(record.isNull(), line).alias("corrupt_line")
    parsed_cols = F.inline(F.array(F.struct(*fields, corrupt_line)))
    return parsed_df.select(*lines_df.drop(col).columns, parsed_cols)


def parse_uploads(uploads_df: DataFrame) -> DataFrame:
    """Replace the whole-file ``content`` column with a parse ``status`` and a ``records`` array.

    =================  ========================================================  ===========
    status             content                                                   records
    =================  ========================================================  ===========
    ``ok``             a single array of objects                                 all
    ``single_object``  a single object                                           the object
    ``trailing``       either of the above plus trailing data, e.g. JSON Lines   first value
    ``not_records``    valid JSON other than an object or an array of objects    none
    ``malformed``      truncated or invalid JSON                                 none
    ``empty``          null or whitespace                                        none
    =================  ========================================================  ===========
    """
    content = F.col("content")
    is_object = first_non_whitespace_char(F.col("content")) == "{"
    jvm_records = F.when(
        is_object, F.array(parse_single_value(content, _RECORD_TYPE))
    ).otherwise(parse_single_value(content, _RECORD_ARRAY_TYPE))
    jvm_status = (
        F.when(content.isNull(), "empty")
        .when(is_object, "single_object")
        .otherwise("ok")
    )
    status = F.coalesce("_exact.status", jvm_status).alias("status")
    records = F.coalesce("_exact.records", "_ordinary", F.array()).alias("records")
    parsed_cols = F.inline(F.array(F.struct(status, records)))
    return _parse(uploads_df, content, jvm_records).select(
        *uploads_df.drop("content").columns, parsed_cols
    )


def is_valid_upload() -> Column:
    """Return whether a row from :func:`parse_uploads` was parsed without data loss."""
    return F.col("status").isin(*VALID_STATUSES)


def validate_uploads(uploads_df: DataFrame, strict: bool = False) -> DataFrame:
    """Replace ``content`` with ``status``, ``n_records`` and ``n_incomplete``.

    A record is incomplete if its instruction or output is null. With ``strict``, evaluating the
    status of a malformed file raises an error that includes its ``path``.
    """
    parsed_df = parse_uploads(uploads_df)
    if strict:
        malformed_error = F.raise_error(
            F.concat(F.lit("malformed JSON file: "), "path")
        )
        parsed_df = parsed_df.filter(
            F.when(F.col("status") == "malformed", malformed_error).otherwise(True)
        )
    incomplete_records = F.filter(
        "records", lambda r: r["instruction"].isNull() | r["output"].isNull()
    )
    counts = {
        "n_records": F.size("records"),
        "n_incomplete": F.size(incomplete_records),
    }
    return parsed_df.withColumns({n: c.cast("bigint") for n, c in counts.items()}).drop(
        "records"
    )


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Explode ``records`` into one row per record, with its position in the file as ``ordinal``.

    The output is rebalanced to avoid partition skew from very large files.
    """
    other_cols = parsed_df.drop("records").columns
    exploded_df = parsed_df.select(
        *other_cols, F.posexplode("records").alias("ordinal", "_record")
    )
    return exploded_df.select(*other_cols, "ordinal", "_record.*").hint(
        "rebalance", "file_id", "ordinal"
    )


def _parse(df: DataFrame, text: Column, jvm_records: Column) -> DataFrame:
    """Add ``jvm_records`` as ``_ordinary`` where known to be lossless, with ``_exact`` as a fallback.

    The Python fallback only parses text that the JVM parser rejects or that has a non-string field.
    """

    def is_lossless(records: Column) -> Column:
        all_objects = F.forall(records, lambda record: record.isNotNull())
        return all_objects & ~may_be_reserialized(records, FIELDS, text)

    parsed_df = with_column_once(
        df, "_ordinary", F.get(F.filter(F.array(jvm_records), is_lossless), 0)
    )
    return parsed_df.withColumn(
        "_exact", parse_exact_records(F.when(F.isnull("_ordinary"), text), FIELDS)
    )
