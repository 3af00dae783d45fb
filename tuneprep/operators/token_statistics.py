"""Dataset token usage statistics, and audits of how well the word limit prevents context overflow.

``token_counts_df`` holds records with an ``n_tokens`` column, as added by ``tokens.count_tokens``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneprep.arguments import require_positive
from tuneprep.defaults import (
    ACCUMULATION,
    BATCH_SIZE,
    BUCKET_WIDTH,
    CONTEXT_LENGTH,
    MAX_OUTPUT_WORDS,
    SEED,
)
from tuneprep.functions.draws import HASH_RANGE, hash_key
from tuneprep.functions.text import exceeds_words
from tuneprep.functions.tokens import token_count
from tuneprep.models.vocabulary import Vocabulary
from tuneprep.operators.running import add_running_totals
from tuneprep.operators.splits import pad_splits
from tuneprep.operators.statistics import QUANTILE_ACCURACY, length_bucket
from tuneprep.schemas import FIELDS
from tuneprep.sources import scratch


def compare_vocabularies(
    df: DataFrame,
    vocabularies: Mapping[str, Vocabulary],
    group_col: str = "source",
    max_len: int = CONTEXT_LENGTH,
) -> DataFrame:
    """Compute token usage per vocabulary and group in one pass, including an EOS token per text."""
    token_counts = [
        F.struct(
            F.lit(name).alias("vocabulary"),
            (token_count("text", v) + 1).alias("n_tokens"),
        )
        for name, v in vocabularies.items()
    ]
    # Use inline_outer: with inline, Spark adds an empty-array filter that re-tokenizes every text.
    return (
        df.select(group_col, F.array(*token_counts).alias("costs"))
        .select(group_col, F.inline_outer("costs"))
        .groupBy("vocabulary", group_col)
        .agg(
            F.count("*").alias("records"),
            F.sum("n_tokens").alias("total_tokens"),
            F.sum(F.least("n_tokens", F.lit(max_len))).alias("used_tokens"),
            F.count_if(F.col("n_tokens") > max_len).alias("truncated_records"),
        )
    )


def audit_context_overflow(
    token_counts_df: DataFrame,
    group_col: str = "source",
    max_words: int = MAX_OUTPUT_WORDS,
    max_len: int = CONTEXT_LENGTH,
) -> DataFrame:
    """Cross-tabulate word limit filtering (kept or dropped) against context overflow, per group."""
    flags_df = token_counts_df.select(
        group_col,
        exceeds_words("output", max_words).alias("dropped"),
        (F.col("n_tokens") > max_len).alias("overflows"),
    )
    is_dropped = F.col("dropped")
    exceeds_context = F.col("overflows")
    return flags_df.groupBy(group_col).agg(
        F.count_if(~is_dropped & ~exceeds_context).alias("kept_fitting"),
        F.count_if(~is_dropped & exceeds_context).alias("kept_overflowing"),
        F.count_if(is_dropped & ~exceeds_context).alias("dropped_fitting"),
        F.count_if(is_dropped & exceeds_context).alias("dropped_overflowing"),
    )


def sweep_word_limits(
    token_counts_df: DataFrame, max_len: int = CONTEXT_LENGTH
) -> DataFrame:
    """Count retained records, overflows and tokens with each distinct output length as ``word_limit``."""
    length_stats_df = token_counts_df.groupBy(
        F.col("output_len").alias("word_limit")
    ).agg(
        F.count("*").alias("kept"),
        F.count_if(F.col("n_tokens") > max_len).alias("overflowing"),
        _sum_tokens_after_truncation(max_len).alias("training_tokens"),
    )
    totals = {name: name for name in ("kept", "overflowing", "training_tokens")}
    return add_running_totals(
        scratch.materialize(length_stats_df, "word-limits"), "word_limit", totals
    )


def compute_token_length_histogram(
    df: DataFrame,
    vocabulary: Vocabulary,
    cols: Sequence[str] = (*FIELDS, "text"),
    width: int = BUCKET_WIDTH,
) -> DataFrame:
    """Compute a histogram of token counts for each text column, as ``field, bucket, count`` rows."""
    counts_df = df.select(*(token_count(name, vocabulary).alias(name) for name in cols))
    lengths_df = counts_df.unpivot([], list(cols), "field", "n_tokens")
    return lengths_df.groupBy("field", length_bucket(F.col("n_tokens"), width)).count()


def estimate_token_quantiles(
    token_counts_df: DataFrame, per_mille: Sequence[int] = (500, 900, 950, 990, 999)
) -> DataFrame:
    """Estimate the required context length, ``n_tokens``, at each ``per_mille`` quantile."""
    quantiles = [value / 1000 for value in per_mille]
    quantiles_df = token_counts_df.agg(
        F.count("*").alias("records"),
        F.percentile_approx("n_tokens", quantiles, QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    exploded_df = quantiles_df.select(
        "*", F.posexplode(F.lit(list(per_mille))).alias("place", "per_mille")
    )
    return exploded_df.select(
        "per_mille", "records", F.get("quantiles", "place").alias("n_tokens")
    )


def compute_token_budget(
    token_counts_df: DataFrame,
    max_len: int = CONTEXT_LENGTH,
    records_per_step: int = BATCH_SIZE * ACCUMULATION,
) -> DataFrame:
    """Compute each split's token totals before and after truncation, and its steps per epoch."""
    require_positive(records_per_step=records_per_step)
    return (
        pad_splits(token_counts_df.select("split", "n_tokens"))
        .groupBy("split")
        .agg(
            F.count("n_tokens").alias("records"),
            F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("total_tokens"),
            _sum_tokens_after_truncation(max_len).alias("used_tokens"),
            F.count_if(F.col("n_tokens") > max_len).alias("truncated_records"),
        )
        .withColumn("steps", F.ceil(F.col("records") / records_per_step))
    )


def estimate_token_budget(
    df: DataFrame,
    vocabulary: Vocabulary,
    key: str,
    fraction: float = 0.05,
    max_len: int = CONTEXT_LENGTH,
    seed: int = SEED,
) -> DataFrame:
    """Estimate tokens per epoch from a random sample of the ``text`` column.

    Rows outside the sample are counted in the same scan, but their text is neither rendered nor
    tokenized.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, got {fraction!r}")
    is_sampled = hash_key(seed, "sample", key) < fraction * HASH_RANGE
    token_counts_df = df.select(
        token_count(F.when(is_sampled, F.col("text")), vocabulary).alias("n_tokens")
    )
    return token_counts_df.agg(
        F.count("*").alias("records"),
        F.count("n_tokens").alias("sampled"),
        F.round(_sum_tokens_after_truncation(max_len) / fraction)
        .cast("bigint")
        .alias("estimated_tokens"),
    )


def _sum_tokens_after_truncation(max_len: int) -> Column:
    """Sum ``n_tokens``, capped at ``max_len`` per row; return 0 for empty input."""
    require_positive(max_len=max_len)
    capped_tokens = F.when(F.col("n_tokens") > max_len, max_len).otherwise(
        F.col("n_tokens")
    )
    return F.coalesce(F.sum(capped_tokens), F.lit(0))
