"""Compute a factor model's exact next-token loss and gradient in a Spark job over pair counts.

The pair counts are partitioned by their first token, so each softmax over the vocabulary is
computed in one task. Tasks return one gradient row per token, and Spark sums those by token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneprep.models.factor_model import ModelSlice, as_list_array, as_matrix
from tuneprep.session import ship_package
from tuneprep.sources import scratch

_CONTEXTS_PER_BLOCK = 256


@dataclass(frozen=True, eq=False)
class Gradient:
    """The mean ``loss`` over ``pairs`` token pairs and its gradients for ``down`` and ``up``."""

    pairs: int
    loss: float
    down: np.ndarray
    up: np.ndarray


class TrainingPairs:
    """Caches pair counts (``token, next_token, pairs``) for repeated gradient computations.

    The counts are materialized first, so losing an executor triggers a re-read rather than
    re-tokenization. Use as a context manager. ``ids`` holds the distinct token ids, and ``ends``
    counts how often each occurs as ``next_token``.
    """

    def __init__(self, counts: DataFrame):
        self._context = counts.sparkSession.sparkContext
        ship_package(counts.sparkSession)
        pairs_df = scratch.materialize(counts, "training-pairs")
        # Collects at most one row per vocabulary id, regardless of the number of pairs.
        marginals = (
            pairs_df.unpivot("pairs", ["token", "next_token"], "side", "id")
            .groupBy("id")
            .agg(
                F.sum(
                    F.when(F.col("side") == "token", 0).otherwise(F.col("pairs"))
                ).alias("ends")
            )
            .toArrow()
            .sort_by("id")
        )
        self.ids = marginals["id"].to_numpy()
        self.ends = marginals["ends"].to_numpy()
        num_blocks = math.ceil(len(self.ids) / _CONTEXTS_PER_BLOCK)
        num_tasks = max(1, min(num_blocks, self._context.defaultParallelism))
        sort_columns = pairs_df.drop("next_token", "pairs").columns
        self._counts = pairs_df.repartition(num_tasks, "token").sortWithinPartitions(
            *sort_columns
        )

    def __enter__(self) -> "TrainingPairs":
        self._counts.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._counts.unpersist()

    def gradient(self, model: ModelSlice, where: Column | None = None) -> Gradient:
        """Compute the gradient over all pairs, optionally filtered by ``where``."""
        counts = self._counts if where is None else self._counts.filter(where)
        totals = _init_gradient_sums(model)
        sum_exprs = ", ".join(f"sum(values[{i}])" for i in range(totals.shape[1]))
        model_bc = self._context.broadcast(model)
        try:
            row_sums = (
                counts.select("token", "next_token", "pairs")
                .mapInArrow(
                    partial(_compute_partition_sums, model_bc),
                    "row bigint, values array<double>",
                )
                .groupBy("row")
                .agg(F.expr(f"array({sum_exprs})").alias("values"))
                .toArrow()
            )
        finally:
            model_bc.destroy()
        totals[row_sums["row"].to_numpy()] = as_matrix(
            row_sums["values"], totals.shape[1]
        )
        num_pairs = int(totals[:, 0].sum())
        totals /= max(num_pairs, 1)
        return Gradient(
            num_pairs, float(totals[:, 1].sum()), *np.hsplit(totals[:, 2:], 2)
        )


def _init_gradient_sums(model: ModelSlice) -> np.ndarray:
    """Allocate a zeroed row per id: pair count, loss, then the ``down`` and ``up`` gradients."""
    return np.zeros((len(model.ids), 2 + 2 * model.down.shape[1]))


def _compute_partition_sums(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = shared.value
    sums = _init_gradient_sums(model)
    for batch in batches:
        tokens, targets = (
            np.searchsorted(model.ids, batch[c]) for c in ("token", "next_token")
        )
        contexts, rows = np.unique(tokens, return_inverse=True)
        counts = batch["pairs"].to_numpy()
        for start in range(0, len(contexts), _CONTEXTS_PER_BLOCK):
            block = contexts[start : start + _CONTEXTS_PER_BLOCK]
            mask = (rows >= start) & (rows < start + len(block))
            _accumulate_block(
                sums, model, block, rows[mask] - start, targets[mask], counts[mask]
            )
    yield pa.record_batch({"row": np.arange(len(sums)), "values": as_list_array(sums)})


def _accumulate_block(
    sums: np.ndarray,
    model: ModelSlice,
    contexts: np.ndarray,
    rows: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
) -> None:
    """Accumulate the pair counts, loss and gradients of a block of contexts into ``sums``.

    The token pairs are ``(contexts[rows], targets)``, weighted by ``counts``.
    """
    down = model.down[contexts]
    logits = down @ model.up.T + model.bias
    max_logits = logits.max(axis=1, initial=model.rest)
    exp_logits = np.exp(logits - max_logits[:, None])
    normalizer = exp_logits.sum(axis=1) + np.exp(model.rest - max_logits)
    pair_losses = (max_logits + np.log(normalizer))[rows] - logits[rows, targets]
    context_counts = np.bincount(rows, counts)

    # The gradient with respect to a logit is the pair's expected count minus its observed count.
    grad_logits = exp_logits * (context_counts / normalizer).astype(np.float32)[:, None]
    np.subtract.at(grad_logits, (rows, targets), counts.astype(np.float32))

    grad_down, grad_up = np.hsplit(sums[:, 2:], 2)
    sums[contexts, 0] += context_counts
    sums[contexts, 1] += np.bincount(rows, counts * pair_losses)
    grad_down[contexts] += grad_logits @ model.up
    grad_up += grad_logits.T @ down
