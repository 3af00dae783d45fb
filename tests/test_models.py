"""Test next-token model training: check counts against brute force and adapters by held-out loss."""

import logging
import threading
from collections import Counter
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from tests.support.compare import to_tuples
from tests.support.factor_models import make_random_model
from tuneprep.models import adapters, finetuning
from tuneprep.models.factor_model import FactorModel
from tuneprep.models.finetuning import Tuning
from tuneprep.models.optimizer import Schedule
from tuneprep.models.sampling import generate_token_ids
from tuneprep.operators.generation import batch_generate
from tuneprep.plans.training import (
    evaluate_model,
    finetune_language_model,
    load_saved_model,
)
from tuneprep.queries import training as queries

VOCAB_SIZE = 50257
BATCHED_SCHEMA = "input_ids array<int>, batch bigint, step bigint"


def count_bigrams(sequences) -> Counter:
    return Counter(bigram for token_ids in sequences for bigram in pairwise(token_ids))


def compute_marginals(bigram_counts: Counter) -> tuple[np.ndarray, np.ndarray]:
    context_counts, target_counts = np.zeros((2, VOCAB_SIZE))
    for (a, b), count in bigram_counts.items():
        context_counts[a] += count
        target_counts[b] += count
    return context_counts, target_counts


@pytest.mark.parametrize("temperature", [0.0, 0.7])
def test_blockwise_sampling_matches_sampling_from_full_logits(temperature):
    model = make_random_model(700, 4)
    methods = {
        name: getattr(model, name) for name in ("start", "candidates", "advance")
    }
    reference = SimpleNamespace(**methods, eos_id=model.eos_id, batch_rows=7)
    args = np.arange(20).reshape(-1, 1), np.full(20, temperature), np.arange(20), 50
    actual, expected = (
        list(map(list, generate_token_ids(m, *args))) for m in (model, reference)
    )
    assert actual == expected


def test_learning_rate_warms_up_then_decays():
    schedule = Schedule(updates=5, learning_rate=1.0, warmup=1)
    assert [schedule.rate(update) for update in range(5)] == [0.5, 1.0, 0.75, 0.5, 0.25]


def test_runs_in_same_task_emit_one_aggregated_sparse_update():
    trainer = finetuning._Trainer(
        make_random_model(20_000, 4), Tuning(negatives=8), Schedule(64, 0.1)
    )
    initial_adapters = trainer.initial_adapters()
    sequences = [[1, 2, 3], [3, 2, 1, 19_000]]
    broadcasts = SimpleNamespace(value=trainer), SimpleNamespace(value=initial_adapters)

    def sum_updates(*runs: int) -> np.ndarray:
        rows = [
            dict(input_ids=sequences[n], batch=n, step=64 * n, run=n, round=0)
            for n in runs
        ]
        packed = pa.concat_tables(
            finetuning._pack_run(pa.Table.from_pylist([r])) for r in rows
        )
        (output_batch,) = finetuning._train_runs(*broadcasts, packed.to_batches())
        assert output_batch.nbytes < initial_adapters.nbytes / 100
        total = np.zeros(initial_adapters.shape, np.int64)
        for block in output_batch.to_pylist():
            indices, values = (
                np.frombuffer(block[name], np.int64) for name in ("rows", "sums")
            )
            total[indices] = values.reshape(-1, 16)
        return total

    assert sum_updates(0).any() and sum_updates(1).any()
    assert np.array_equal(sum_updates(0, 1), sum_updates(0) + sum_updates(1))


def patch_loss_writer(monkeypatch, before_write) -> None:
    original_parquet = DataFrameWriter.parquet

    def patched_parquet(writer, path):
        if "loss-curve" in path:
            before_write()
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", patched_parquet)


def test_repeated_sampling_does_not_recompute_logits(monkeypatch):
    calls, logits_fn = [], FactorModel._logits
    monkeypatch.setattr(
        FactorModel, "_logits", lambda *args: calls.append(1) or logits_fn(*args)
    )
    sample = make_random_model(700, 4).sampler()
    sampled_ids = {sample(5, 0.7, uniform) for uniform in np.linspace(0, 0.999, 500)}
    assert len(sampled_ids) > 100 and len(calls) == 1 + 3
