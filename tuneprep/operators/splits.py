"""Assign records to train, validation and test splits without a sort or shuffle."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneprep.defaults import SEED, SPLIT_WEIGHTS, SPLITS
from tuneprep.functions.draws import HASH_RANGE, hash_content, hash_key
from tuneprep.functions.text import has_word
from tuneprep.schemas import FIELDS


def random_split(
    df: DataFrame,
    key: str | None = None,
    weights: Mapping[str, float] = SPLIT_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Assign each row a random ``split`` independently, so duplicates may land in different splits.

    With a unique ``key``, the assignment is independent of partitioning. Without one, it depends on
    the row's position in its partition: apply it directly to a file scan, and materialize the result
    before reading it more than once.
    """
    split_value = (
        hash_key(seed, "split", key) if key else F.floor(F.rand(seed) * HASH_RANGE)
    )
    return _assign_split(df, split_value, weights)


def stable_split(
    df: DataFrame,
    key: Sequence[str] = FIELDS,
    weights: Mapping[str, float] = SPLIT_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Assign ``split`` deterministically from a content hash of the ``key`` columns.

    Duplicates share a split, and adding or removing records does not affect other assignments.
    """
    return _assign_split(df, hash_content(seed, *key), weights)


def split_by_instruction(
    df: DataFrame, weights: Mapping[str, float] = SPLIT_WEIGHTS, seed: int = SEED
) -> DataFrame:
    """Assign ``split`` by instruction so that held-out instructions never appear in train."""
    return stable_split(df, ["instruction"], weights, seed)


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(F.col("split") == split_name)


def pad_splits(df: DataFrame, split_names: Sequence[str] = SPLITS) -> DataFrame:
    """Add a null placeholder row per split so that grouping by ``split`` includes empty splits."""
    placeholders_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.array(*map(F.lit, split_names))).alias("split")
    )
    return df.unionByName(placeholders_df, allowMissingColumns=True)


def compute_split_sizes(
    df: DataFrame, split_names: Sequence[str] = SPLITS
) -> DataFrame:
    """Return the row ``count`` of each split, including 0 for empty splits."""
    padded_df = pad_splits(
        df.select("split", F.lit(True).alias("present")), split_names
    )
    return padded_df.groupBy("split").agg(F.count("present").alias("count"))


def profile_splits(
    prepared_df: DataFrame, split_names: Sequence[str] = SPLITS
) -> DataFrame:
    """Compute the record count, number of records with input, and mean lengths for each split."""
    metrics_df = prepared_df.select(
        "split",
        "output_len",
        has_word("input").alias("has_input"),
        F.length("text").alias("chars"),
    )
    return (
        pad_splits(metrics_df, split_names)
        .groupBy("split")
        .agg(
            F.count("output_len").alias("records"),
            F.count_if("has_input").alias("with_input"),
            F.avg("output_len").alias("mean_output_len"),
            F.avg("chars").alias("mean_text_chars"),
        )
    )


def _assign_split(
    df: DataFrame, split_value: Column, weights: Mapping[str, float]
) -> DataFrame:
    exact_weights = [Fraction(str(weight)) for weight in weights.values()]
    if sum(exact_weights) <= 0 or min(exact_weights) < 0:
        raise ValueError(
            f"split weights must not be negative or all zero, got {dict(weights)}"
        )
    upper_bounds = [
        int(HASH_RANGE * cum_weight / sum(exact_weights))
        for cum_weight in accumulate(exact_weights)
    ]
    *preceding_splits, (last_split, _) = zip(weights, upper_bounds, strict=True)
    split = F.lit(last_split)
    for name, upper_bound in reversed(preceding_splits):
        split = F.when(F.col("_draw") < upper_bound, name).otherwise(split)
    return df.withColumn("_draw", split_value).withColumn("split", split).drop("_draw")
