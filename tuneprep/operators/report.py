"""Build the statistics report: length summary, histogram and input presence in one nested row.

Records are first aggregated into a *profile* of exact sums, with one row per histogram bucket. All
three report sections are derived from it, so a batch job scans its records once and a streaming
job needs no other state.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneprep.defaults import BUCKET_WIDTH
from tuneprep.operators.statistics import SUMMARY_NAMES, length_bucket
from tuneprep.schemas import LENGTH_COLUMNS

# Top-level keys of the report. Despite its key, the summary covers all three length columns.
SUMMARY_SECTION = "instruction_len_describe"
HISTOGRAM_SECTION = "instruction_len_histogram"
INPUT_PRESENCE_SECTION = "input_presence"

_SUMMARY_COLUMNS = ", ".join(
    f"{name} map<string, string>" for name in ("summary", *LENGTH_COLUMNS)
)
REPORT_SCHEMA = (
    f"{SUMMARY_SECTION} struct<{_SUMMARY_COLUMNS}>, "
    f"{HISTOGRAM_SECTION} array<struct<bucket bigint, count bigint>>, "
    f"{INPUT_PRESENCE_SECTION} array<struct<has_input string, count bigint>>"
)

_EXACT_DECIMAL_TYPE = "decimal(38, 0)"


def build_eda_report(df: DataFrame, width: int = BUCKET_WIDTH) -> DataFrame:
    """Build the single-row report from records that have the three word count columns."""
    return build_report_from_profile(compute_length_profile(df, width))


def compute_length_profile(df: DataFrame, width: int = BUCKET_WIDTH) -> DataFrame:
    """Compute counts, sums, sums of squares, minimums and maximums per instruction length bucket."""
    agg_exprs = [
        F.count("*").alias("count"),
        F.count_if(F.col("input_len") > 0).alias("with_input"),
    ]
    for name in LENGTH_COLUMNS:
        length = F.col(name).cast("bigint")
        agg_exprs += [
            F.sum(length).alias(f"{name}_sum"),
            F.sum((length * length).cast(_EXACT_DECIMAL_TYPE)).alias(f"{name}_squares"),
            F.min(length).alias(f"{name}_min"),
            F.max(length).alias(f"{name}_max"),
        ]
    return df.groupBy(length_bucket(F.col("instruction_len"), width)).agg(*agg_exprs)


def build_report_from_profile(profile_df: DataFrame) -> DataFrame:
    """Aggregate the buckets from :func:`compute_length_profile` into the report."""
    summary = F.struct(
        _to_row_number_map(*map(F.lit, SUMMARY_NAMES)).alias("summary"),
        *(_to_row_number_map(*_summarize(name)).alias(name) for name in LENGTH_COLUMNS),
    )
    histogram = F.sort_array(F.collect_list(F.struct("bucket", "count")))
    presence_counts = {
        "false": F.sum("count") - F.sum("with_input"),
        "true": F.sum("with_input"),
    }
    presence = F.array(
        *(
            F.struct(F.lit(k).alias("has_input"), n.alias("count"))
            for k, n in presence_counts.items()
        )
    )
    return profile_df.agg(
        summary.alias(SUMMARY_SECTION),
        histogram.alias(HISTOGRAM_SECTION),
        presence.alias(INPUT_PRESENCE_SECTION),
    ).withColumn(
        INPUT_PRESENCE_SECTION,
        F.filter(INPUT_PRESENCE_SECTION, lambda entry: entry["count"] > 0),
    )


def flatten_report(report_df: DataFrame) -> DataFrame:
    """Return one ``section, item, value`` row per statistic, for charting and comparing runs."""
    summary = [
        _statistic_struct(
            SUMMARY_SECTION,
            F.lit(f"{name}.{stat}"),
            F.col(SUMMARY_SECTION)[name][str(index)],
        )
        for name in LENGTH_COLUMNS
        for index, stat in enumerate(SUMMARY_NAMES)
    ]
    histogram = F.transform(
        HISTOGRAM_SECTION,
        lambda e: _statistic_struct(HISTOGRAM_SECTION, e["bucket"], e["count"]),
    )
    presence = F.transform(
        INPUT_PRESENCE_SECTION,
        lambda e: _statistic_struct(INPUT_PRESENCE_SECTION, e["has_input"], e["count"]),
    )
    return report_df.select(F.inline(F.concat(F.array(*summary), histogram, presence)))


def _summarize(name: str) -> list[Column]:
    """Return a length column's statistics in ``SUMMARY_NAMES`` order, with null where undefined."""
    count = F.coalesce(F.sum("count"), F.lit(0))
    total = F.sum(f"{name}_sum")
    variance_numerator = (
        F.sum(f"{name}_squares") * count - total.cast(_EXACT_DECIMAL_TYPE) * total
    )
    variance = F.try_divide(
        variance_numerator.cast("double"), count.cast("double") * (count - 1)
    )
    mean = F.try_divide(total, count)
    return [count, mean, F.sqrt(variance), F.min(f"{name}_min"), F.max(f"{name}_max")]


def _to_row_number_map(*values: Column) -> Column:
    row_numbers = F.array(*(F.lit(str(index)) for index in range(len(values))))
    return F.map_from_arrays(
        row_numbers, F.array(*(value.cast("string") for value in values))
    )


def _statistic_struct(section: str, item: Column, value: Column) -> Column:
    return F.struct(
        F.lit(section).alias("section"),
        item.cast("string").alias("item"),
        value.cast("double").alias("value"),
    )
