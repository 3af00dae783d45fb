"""Count-based next-token models, used as baselines for a fine-tuned model.

A *pair* is a bigram: two adjacent token IDs in a sequence. Pairs are partially aggregated before
the shuffle, so template pairs repeated in every record do not become hot keys. The number of
distinct successors per token is bounded by the vocabulary size, regardless of corpus size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tuneprep.defaults import SPLITS
from tuneprep.operators.layout import broadcast_if_bounded
from tuneprep.sources import scratch


def explode_token_pairs(
    sequences: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode ``input_ids`` into one ``token, next_token`` row per bigram."""
    n_pairs = F.greatest(F.array_size("input_ids") - 1, F.lit(0))
    pairs = F.arrays_zip(
        F.slice("input_ids", 1, n_pairs), F.slice("input_ids", 2, n_pairs)
    )
    return sequences.select(*keep_cols, F.inline(pairs).alias("token", "next_token"))


def count_pairs(sequences: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the count of each bigram in a ``pairs`` column."""
    grouped = explode_token_pairs(sequences, group_cols).groupBy(
        *group_cols, "token", "next_token"
    )
    return grouped.agg(F.count("*").alias("pairs"))


def fit_next_token_model(sequences: DataFrame) -> DataFrame:
    """Estimate the unsmoothed ``probability`` of each observed ``next_token`` given ``token``."""
    token_total = F.sum("pairs").over(Window.partitionBy("token"))
    return count_pairs(sequences).withColumn(
        "probability", F.col("pairs") / token_total
    )


def compute_heldout_loss(sequences: DataFrame, vocabulary_size: int) -> DataFrame:
    """Compute the mean negative log-likelihood per split for two models fitted on train only.

    The *base* model is a unigram model with add-one smoothing. The *fitted* model is a bigram model
    that adds the base model as one pseudo-observation, so no pair has zero probability.
    Losses are computed once per distinct pair and weighted by its counts.
    """
    flagged = sequences.withColumns(
        {split: F.col("split") == split for split in SPLITS}
    )
    split_counts = [F.count_if(split).alias(split) for split in SPLITS]
    counts = (
        explode_token_pairs(flagged, SPLITS)
        .groupBy("token", "next_token")
        .agg(*split_counts)
    )
    counts = scratch.materialize(counts, "pair-counts")

    def marginal_counts(key, output_col):
        totals = counts.groupBy(key).agg(F.sum("train").alias(output_col))
        return broadcast_if_bounded(totals, vocabulary_size)

    base_prob = (F.col("ends") + 1) / (
        counts.agg(F.sum("train")).scalar() + vocabulary_size
    )
    scored = (
        counts.join(marginal_counts("token", "starts"), "token")
        .join(marginal_counts("next_token", "ends"), "next_token")
        .withColumn("base", base_prob)
        .withColumn("fitted", (F.col("train") + F.col("base")) / (F.col("starts") + 1))
    )

    def compute_loss(split, prob_col):
        return F.try_divide(F.sum(-F.log(prob_col) * F.col(split)), F.sum(split))

    split_metrics = [
        F.struct(
            F.lit(split).alias("split"),
            F.coalesce(F.sum(split), F.lit(0)).alias("pairs"),
            compute_loss(split, "base").alias("base_loss"),
            compute_loss(split, "fitted").alias("fitted_loss"),
        )
        for split in SPLITS
    ]
    return scored.agg(F.array(*split_metrics).alias("rows")).select(F.inline("rows"))
