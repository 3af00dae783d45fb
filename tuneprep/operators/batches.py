"""Per-epoch shuffling and batch assignment for training records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tuneprep.arguments import require_positive
from tuneprep.defaults import ACCUMULATION, BATCH_SIZE, SEED
from tuneprep.operators.layout import broadcast_if_bounded
from tuneprep.operators.running import add_running_totals
from tuneprep.sources import scratch


def assign_batches(
    df: DataFrame,
    key: str,
    batch_size: int = BATCH_SIZE,
    accumulation: int = ACCUMULATION,
    epochs: int = 1,
    seed: int = SEED,
    range_digits: int = 4,
) -> DataFrame:
    """Reshuffle the rows for each ``epoch`` and add their ``position``, ``batch`` and ``step``.

    Each epoch is ordered by the MD5 of ``seed:epoch:key``; ``key`` must be unique. All four columns
    are zero-based, and a final partial batch is kept.

    To avoid a global sort, the first ``range_digits`` hex digits of the digest partition each epoch
    into evenly sized ranges. Rows are numbered within their range, then offset by the row count of
    the preceding ranges. ``df`` is scanned twice, once for its keys only.
    """
    require_positive(
        batch_size=batch_size,
        accumulation=accumulation,
        epochs=epochs,
        range_digits=range_digits,
    )
    hashed = (
        df.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
        .withColumn("_digest", F.md5(F.concat_ws(":", F.lit(seed), "epoch", key)))
        .withColumn("_range", F.substring("_digest", 1, range_digits))
    )

    cumulative_count = F.sum("count").over(
        Window.partitionBy("epoch").orderBy("_range")
    )
    offsets = (
        hashed.groupBy("epoch", "_range")
        .count()
        .select("epoch", "_range", (cumulative_count - F.col("count")).alias("_start"))
    )

    rank_in_range = F.row_number().over(
        Window.partitionBy("epoch", "_range").orderBy("_digest", key)
    )
    return (
        hashed.join(
            broadcast_if_bounded(offsets, epochs * 16**range_digits),
            ["epoch", "_range"],
        )
        .select(
            "epoch",
            *df.columns,
            (F.col("_start") + rank_in_range - 1).alias("position"),
        )
        .withColumn("batch", F.expr(f"position div {batch_size:d}"))
        .withColumn("step", F.expr(f"batch div {accumulation:d}"))
    )


def compute_tokens_per_step(batched_df: DataFrame, length_col: str) -> DataFrame:
    """Compute token counts per ``step`` for one epoch, given each row's length after truncation.

    ``peak_batch_tokens`` is the size of the step's largest batch after padding to its longest row,
    which determines peak memory use. ``tokens_so_far`` is the running token total.
    """
    # A step has only a few rows, so one shuffle by step serves both aggregations.
    batch_stats = (
        batched_df.repartition("step")
        .groupBy("step", "batch")
        .agg(
            F.count("*").alias("records"),
            F.sum(length_col).alias("tokens"),
            (F.count("*") * F.max(length_col)).alias("padded"),
        )
    )
    step_stats = batch_stats.groupBy("step").agg(
        F.sum("records").cast("int").alias("records"),
        F.sum("tokens").alias("tokens"),
        F.max("padded").cast("int").alias("peak_batch_tokens"),
    )
    return add_running_totals(
        scratch.materialize(step_stats, "steps"), "step", {"tokens_so_far": "tokens"}
    )
