"""Record counts and word count statistics, each using one scan and map-side partial aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneprep.arguments import require_positive
from tuneprep.defaults import BUCKET_WIDTH, MAX_OUTPUT_WORDS
from tuneprep.functions.text import exceeds_words, has_content, has_word, word_count
from tuneprep.schemas import LENGTH_COLUMNS
from tuneprep.sources import scratch

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY per group.
QUANTILE_ACCURACY = 10_000

_SUMMARY_AGGREGATES = {
    "count": F.count,
    "mean": F.avg,
    "stddev": F.stddev_samp,
    "min": F.min,
    "max": F.max,
}
SUMMARY_NAMES = tuple(_SUMMARY_AGGREGATES)


def compute_stage_counts(
    df: DataFrame, group_cols: Sequence[str] = (), max_words: int = MAX_OUTPUT_WORDS
) -> DataFrame:
    """Count the raw records that are ``loaded``, ``cleaned`` and ``kept``, overall or per group."""
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("loaded"),
        F.count_if(_has_required_fields()).alias("cleaned"),
        F.count_if(_has_required_fields() & ~exceeds_words("output", max_words)).alias(
            "kept"
        ),
    )


def compute_source_yield(
    df: DataFrame, group_col: str = "source", max_words: int = MAX_OUTPUT_WORDS
) -> DataFrame:
    """Compute each source's stage counts, retained record statistics and share of the dataset."""
    metrics_df = df.select(
        group_col,
        F.when(_has_required_fields(), word_count("output")).alias("words"),
        has_word("input").alias("has_input"),
    )
    is_retained = F.col("words") <= max_words
    source_stats_df = metrics_df.groupBy(group_col).agg(
        F.count("*").alias("loaded"),
        F.count("words").alias("cleaned"),
        F.count_if(is_retained).alias("kept"),
        F.count_if(is_retained & F.col("has_input")).alias("with_input"),
        F.avg(F.when(is_retained, F.col("words"))).alias("mean_output_len"),
    )
    source_stats_df = scratch.materialize(source_stats_df, "source-yield")
    total_retained = source_stats_df.agg(F.sum("kept")).scalar()
    return source_stats_df.withColumn(
        "kept_share", F.try_divide("kept", total_retained)
    )


def describe_lengths(df: DataFrame, cols: Sequence[str] = LENGTH_COLUMNS) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each column as doubles."""
    rows = [
        F.struct(
            F.lit(stat).alias("summary"),
            *(agg_func(name).cast("double").alias(name) for name in cols),
        )
        for stat, agg_func in _SUMMARY_AGGREGATES.items()
    ]
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def length_bucket(length: Column, width: int = BUCKET_WIDTH) -> Column:
    """Return the lower bound of the histogram bucket that contains ``length``."""
    require_positive(width=width)
    return (F.floor(length / width) * width).alias("bucket")


def compute_length_histogram(
    df: DataFrame, col: str = "instruction_len", width: int = BUCKET_WIDTH
) -> DataFrame:
    """Return the row ``count`` of each non-empty ``bucket``, in ascending bucket order."""
    return df.groupBy(length_bucket(F.col(col), width)).count().orderBy("bucket")


def count_input_presence(df: DataFrame, col: str = "input") -> DataFrame:
    """Count rows by whether ``col`` contains a word; ``has_input`` is the string "true" or "false"."""
    return df.groupBy(has_word(col).cast("string").alias("has_input")).count()


def estimate_length_quantiles(
    df: DataFrame, group_col: str = "source", cols: Sequence[str] = LENGTH_COLUMNS
) -> DataFrame:
    """Estimate ``p50``, ``p90`` and ``p99`` for each group and length column (``field``).

    Each task shuffles one small sketch per group, so skewed groups are not a bottleneck.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantile_exprs = [
        F.percentile_approx(c, list(quantiles.values()), QUANTILE_ACCURACY)
        for c in cols
    ]
    return (
        df.groupBy(group_col)
        .agg(F.count("*"), *quantile_exprs)
        .toDF(group_col, "records", *cols)
        .unpivot([group_col, "records"], list(cols), "field", "quantiles")
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(quantiles)}
        )
        .select(group_col, "field", "records", *quantiles)
    )


def _has_required_fields() -> Column:
    return has_content("instruction") & has_content("output")
