"""Evaluate the exact next-token loss of a factor model on stored sequences."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneprep.models.factor_model import FactorModel
from tuneprep.operators.layout import repartition_by_key
from tuneprep.session import ship_package


def add_loss(sequences: DataFrame, model: FactorModel) -> DataFrame:
    """Add ``pairs``, the number of adjacent token pairs in ``input_ids``, and their mean ``loss``.

    The softmax normalizer over the full vocabulary is expensive but depends only on a pair's first
    token. It is computed once per distinct token id, so ``sequences`` is scanned twice. The loss is
    null for sequences with fewer than two tokens.
    """
    sc = sequences.sparkSession.sparkContext
    vocab_size = len(model.bias)
    ship_package(sequences.sparkSession)
    model_bc = sc.broadcast(model)

    @F.arrow_udf("double")
    def log_normalizer(tokens: pa.Array) -> pa.Array:
        return pa.array(
            map(model_bc.value.log_normalizer, tokens.to_pylist()), pa.float64()
        )

    # Collects at most one row per vocabulary id, regardless of the number of sequences.
    oov_error = F.raise_error(
        f"the text holds ids beyond the model's vocabulary of {vocab_size}"
    )
    token = F.when(F.col("id").between(0, vocab_size - 1), F.col("id")).otherwise(
        oov_error
    )
    ids_df = repartition_by_key(
        sequences.select(F.explode("input_ids").alias("id")).distinct(), "id"
    )
    ids, values = ids_df.select("id", log_normalizer(token)).toArrow().columns
    log_normalizers = np.zeros(vocab_size)
    log_normalizers[ids.to_numpy()] = values.to_numpy()

    def mean_loss(ids: np.ndarray | None) -> float | None:
        if ids is None or len(ids) < 2:
            return None
        return np.mean(
            log_normalizers[ids[:-1]] - model_bc.value.pair_logits(ids[:-1], ids[1:])
        )

    @F.arrow_udf("double")
    def sequence_loss(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(mean_loss, batch.to_numpy(zero_copy_only=False)), pa.float64()
        )

    num_pairs = F.greatest(F.array_size("input_ids") - 1, F.lit(0))
    return sequences.withColumns(
        {"pairs": num_pairs, "loss": sequence_loss("input_ids")}
    )


def build_loss_report(losses: DataFrame, by: Sequence[str] = ("split",)) -> DataFrame:
    """Aggregate ``records``, ``pairs``, pair-weighted ``loss`` and ``perplexity`` per group."""
    loss = F.try_divide(F.sum(F.col("loss") * F.col("pairs")), F.sum("pairs"))
    return losses.groupBy(*by).agg(
        F.count("*").alias("records"),
        F.sum("pairs").alias("pairs"),
        loss.alias("loss"),
        F.exp(loss).alias("perplexity"),
    )
