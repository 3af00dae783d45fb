"""Distributed running totals that avoid moving the whole table into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def add_running_totals(
    df: DataFrame,
    order_by: str,
    totals: Mapping[str, str],
    partition_by: Sequence[str] = (),
    block_bits: int = 14,
) -> DataFrame:
    """Add an inclusive cumulative sum for each ``output_col: input_col`` entry in ``totals``.

    ``order_by`` must be an integer column that is unique within each window partition, and keys must
    be non-null. Rows are summed in parallel in blocks of ``2**block_bits`` consecutive values; the
    window that computes block offsets processes only one row per block. ``df`` is scanned twice.
    """
    block_keys = [*partition_by, "_block"]
    blocks_df = df.withColumn("_block", F.shiftright(order_by, block_bits))

    block_sums_df = blocks_df.groupBy(*block_keys).agg(
        *(F.sum(c).alias(n) for n, c in totals.items())
    )
    offset_window = Window.partitionBy(*partition_by).orderBy("_block")
    offsets_df = block_sums_df.select(
        *block_keys,
        F.struct(
            *((F.sum(n).over(offset_window) - F.col(n)).alias(n) for n in totals)
        ).alias("_carried"),
    )

    block_window = Window.partitionBy(*block_keys).orderBy(order_by)
    running_totals = {
        n: F.col("_carried")[n] + F.sum(c).over(block_window) for n, c in totals.items()
    }
    return (
        blocks_df.join(offsets_df, block_keys)
        .withColumns(running_totals)
        .drop("_block", "_carried")
    )
