"""Column expressions shared by several operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneprep.operators.layout import with_column_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_TYPE = "array<struct<start:int,end:int>>"

_PREFIX_SUM_BLOCK_SIZE = 128


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def extract_matches(text: Column, pattern: str) -> Column:
    """Extract all non-overlapping matches of a pattern, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if nested lambdas reference it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the sums of the first 0, 1, ..., n elements of an integer array.

    Appending copies the array, so sums are computed in blocks to limit the cost on long arrays.
    """

    def scan(values: Column) -> Column:
        initial = F.array(F.lit(0))
        return F.aggregate(
            values,
            initial,
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def scan_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(values), F.lit(_PREFIX_SUM_BLOCK_SIZE))
        return F.transform(
            starts,
            lambda start: scan(F.slice(values, start + 1, _PREFIX_SUM_BLOCK_SIZE)),
        )

    def merge_blocks(blocks: Column) -> Column:
        offsets = scan(F.transform(blocks, lambda sums: F.element_at(sums, -1)))
        shifted = F.zip_with(
            blocks,
            F.slice(offsets, 1, F.size(blocks)),
            lambda sums, offset: F.transform(
                F.slice(sums, 1, _PREFIX_SUM_BLOCK_SIZE), lambda s: s + offset
            ),
        )
        return F.flatten(shifted)

    return bind(bind(numbers, scan_blocks), merge_blocks)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping spans.

    ``start`` must be the first struct field. A merged span takes all fields except ``end`` from
    its earliest span.
    """

    def merge_sorted(sorted_spans: Column, ends: Column) -> Column:
        def is_group_start(i: Column) -> Column:
            return F.coalesce(
                F.get(sorted_spans, i)["start"] >= F.get(ends, i - 1), F.lit(True)
            )

        return F.zip_with(
            F.filter(sorted_spans, lambda _, i: is_group_start(i)),
            F.filter(ends, lambda _, i: is_group_start(i + 1)),
            lambda span, end: span.withField("end", end),
        )

    return bind(
        F.sort_array(spans),
        lambda sorted_spans: bind(
            F.sort_array(sorted_spans["end"]),
            lambda ends: merge_sorted(sorted_spans, ends),
        ),
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, evaluating it once per row."""
    temp_col = "_fields"
    while temp_col in map(str.lower, df.columns):
        temp_col += "_"
    struct_df = with_column_once(df, temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)
