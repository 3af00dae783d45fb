"""Audit held-out splits for data leakage and length distribution shift relative to train."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneprep.defaults import HELD_OUT_SPLITS, SPLITS
from tuneprep.operators.layout import broadcast_if_bounded
from tuneprep.operators.running import add_running_totals
from tuneprep.schemas import FIELDS, LENGTH_COLUMNS
from tuneprep.sources import scratch

# Overlap levels: records match on the first field, the first two fields, or all three.
_OVERLAP_COLUMNS = ("same_instruction", "same_prompt", "same_example")


def audit_split_leakage(df: DataFrame) -> DataFrame:
    """Count the cleaned held-out records whose instruction, prompt or full example appears in train.

    To avoid a join, records are counted by SHA-256 digest and split; held-out records count as
    leaked if their digest has a nonzero train count. Partial aggregation reduces a heavily
    duplicated instruction to one row per task, so it does not skew the shuffle.
    """
    # Replace each field with a chained digest of that field and all preceding fields.
    prev_digest = F.lit(b"")
    for name in FIELDS:
        digest = F.sha2(F.concat(prev_digest, F.col(name).cast("binary")), 256)
        df = df.withColumn(name, F.unhex(digest))
        prev_digest = F.col(name)
    digests_df = df.select(
        "split", F.posexplode(F.array(*FIELDS)).alias("level", "digest")
    )
    digest_counts_df = _count_by_split(digests_df, ["level", "digest"])

    def count_records(split, condition):
        return F.coalesce(F.sum(F.when(condition, F.col(split))), F.lit(0))

    level = F.col("level")
    in_train = F.col("train") > 0
    rows = [
        F.struct(
            F.lit(split).alias("split"),
            count_records(split, level == 0).alias("records"),
            *(
                count_records(split, in_train & (level == i)).alias(n)
                for i, n in enumerate(_OVERLAP_COLUMNS)
            ),
        )
        for split in HELD_OUT_SPLITS
    ]
    return digest_counts_df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def audit_split_length_balance(
    df: DataFrame, cols: Sequence[str] = LENGTH_COLUMNS
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance from train for each held-out split and length column.

    The distance, ``max_gap``, is computed exactly from length frequencies and is null if either
    split is empty.
    """
    lengths_df = df.unpivot("split", list(cols), "field", "length")
    frequencies_df = scratch.materialize(
        _count_by_split(lengths_df, ["field", "length"]), "lengths"
    )
    sizes_df = frequencies_df.groupBy("field").agg(
        *(F.sum(s).alias(f"{s}_size") for s in SPLITS)
    )
    cumulative_df = add_running_totals(
        frequencies_df, "length", {s: s for s in SPLITS}, ["field"]
    )
    ecdf_df = cumulative_df.join(
        broadcast_if_bounded(sizes_df, len(cols)), "field"
    ).withColumns({split: F.try_divide(split, f"{split}_size") for split in SPLITS})

    def ks_distance(split, field):
        return F.max(
            F.when(F.col("field") == field, F.abs(F.col(split) - F.col("train")))
        )

    rows = [
        F.struct(
            F.lit(s).alias("split"),
            F.lit(f).alias("field"),
            ks_distance(s, f).alias("max_gap"),
        )
        for s in HELD_OUT_SPLITS
        for f in cols
    ]
    return ecdf_df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def _count_by_split(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.count_if(F.col("split") == s).alias(s) for s in SPLITS)
    )
