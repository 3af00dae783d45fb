"""Low-rank adapter (LoRA) fine-tuning with local optimizer steps and periodic averaging.

The training steps are split into *runs* of ``sync_steps`` steps. In each *round*, every worker
takes the next run, starts from the broadcast adapters, and makes one optimizer update per step,
accumulating gradients over the step's batches. Spark then averages the workers' deltas. A round is
one job, and only the adapters, whose size is independent of the data, are collected to the driver.

When there are more workers than cores, a task processes several workers' runs sequentially and
emits only the sum of their deltas.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneprep.arguments import require_non_negative, require_positive
from tuneprep.concurrency import background_runner
from tuneprep.defaults import ADAPTER_ALPHA, ADAPTER_RANK, SEED
from tuneprep.models.factor_model import (
    MAX_PARAMETERS,
    FactorModel,
    validate_model_size,
)
from tuneprep.models.optimizer import RowAdamW, Schedule
from tuneprep.session import ship_package
from tuneprep.sources import scratch

LOSS_CURVE_SCHEMA = "step bigint, pairs bigint, learning_rate double, loss double"

_LOSS_POINTS_SCHEMA = f"points array<struct<{LOSS_CURVE_SCHEMA}>>"
_ROWS_PER_BLOCK = 2**12
_FIXED_POINT_SCALE = 2**30

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Tuning:
    """Fine-tuning hyperparameters. The same settings and data give the same model on any cluster.

    ``workers`` defaults to the square root of the number of runs, with a minimum of 8, so both
    parallelism and the number of rounds scale with the data. Each step uses a sampled softmax over
    its target ids and about ``negatives`` others, importance-weighted to represent the rest of the
    vocabulary.
    """

    rank: int = ADAPTER_RANK
    alpha: float = ADAPTER_ALPHA
    learning_rate: float = 0.1
    warmup_steps: int = 5
    weight_decay: float = 0.01
    sync_steps: int = 64
    workers: int | None = None
    negatives: int = 512
    seed: int = SEED
    max_parameters: int = MAX_PARAMETERS

    def __post_init__(self):
        require_positive(
            rank=self.rank, alpha=self.alpha, learning_rate=self.learning_rate
        )
        require_positive(sync_steps=self.sync_steps, negatives=self.negatives)
        require_non_negative(workers=self.workers or 0, seed=self.seed)


def finetune(
    train_df: DataFrame, base: FactorModel, tuning: Tuning = Tuning()
) -> tuple[FactorModel, DataFrame]:
    """Fine-tune adapters for both matrices of ``base``; return the merged model and loss curve.

    ``train_df`` is a materialized training set with ``input_ids``, ``batch``, ``step`` and, for
    multiple epochs, ``epoch``. The curve has one row per step, with the loss before its update.
    """
    spark = train_df.sparkSession
    vocab_size = len(base.bias)
    validate_model_size(vocab_size, tuning.rank, tuning.max_parameters)
    ship_package(spark)
    epoch = F.col("epoch") if "epoch" in train_df.columns else F.lit(0)
    stats_df = train_df.agg(
        F.max(epoch) + 1, F.max("step") + 1, F.max(F.array_max("input_ids"))
    )
    epochs, steps_per_epoch, max_token_id = stats_df.first()
    curve_path = scratch.create_scratch_folder(spark, "loss-curve")
    if not steps_per_epoch:
        return base, spark.read.schema(LOSS_CURVE_SCHEMA).parquet(curve_path)
    if (max_token_id or 0) >= vocab_size:
        raise ValueError(
            f"the text holds ids beyond the model's vocabulary of {vocab_size}"
        )

    steps = epochs * steps_per_epoch
    interval = tuning.sync_steps
    workers = tuning.workers or max(math.isqrt(steps // interval), 8)
    full_rounds, remainder = divmod(steps, workers * interval)
    rounds = full_rounds + bool(remainder)
    updates = full_rounds * interval + min(remainder, interval)
    schedule = Schedule(
        updates, tuning.learning_rate, tuning.warmup_steps, tuning.weight_decay
    )
    packed_df = (
        train_df.withColumn(
            "step", epoch.cast("bigint") * steps_per_epoch + F.col("step")
        )
        .select(
            "input_ids", "batch", "step", F.expr(f"step div {interval:d}").alias("run")
        )
        .withColumn("round", F.expr(f"run div {workers:d}").cast("int"))
        .repartitionById(rounds, "round")
        .groupBy("round", "run")
        .applyInArrow(_pack_run, "round int, run bigint, records binary")
    )

    trainer = _Trainer(base, tuning, schedule)
    trainer_bc = spark.sparkContext.broadcast(trainer)
    adapters = trainer.initial_adapters()
    log.info(
        "Tuning %d parameters in %d steps on up to %d workers",
        adapters.size,
        steps,
        workers,
    )
    with scratch.temporary_materialization(
        packed_df, "rounds", ["round"]
    ) as runs_df, background_runner(spark) as submit:
        for round_index in range(rounds):
            round_df = runs_df.filter(F.col("round") == round_index)
            num_tasks = min(workers, spark.sparkContext.defaultParallelism)
            adapters = adapters + _run_training_round(
                round_df, num_tasks, trainer_bc, adapters, curve_path, submit
            )
            completed_steps = min((round_index + 1) * workers * interval, steps)
            log.info("Finished %d of %d steps", completed_steps, steps)
    return trainer.merge(adapters), spark.read.schema(LOSS_CURVE_SCHEMA).parquet(
        curve_path
    )


@dataclass(frozen=True)
class _Trainer:
    """Runs the local training loop of one worker.

    The adapters are stacked in one matrix with ``rank`` columns, ``down`` first and then ``up``.
    Each has one row per token id (the left factor, initialized to zero), followed by one row per
    embedding dimension (the right factor).
    """

    base: FactorModel
    tuning: Tuning
    schedule: Schedule

    def initial_adapters(self) -> np.ndarray:
        (vocab_size, width), rank = self.base.down.shape, self.tuning.rank
        adapters = np.zeros((2, vocab_size + width, rank), np.float32)
        adapters[:, vocab_size:] = np.random.default_rng(self.tuning.seed).normal(
            size=(2, width, rank)
        )
        return adapters.reshape(-1, rank)

    def merge(self, adapters: np.ndarray) -> FactorModel:
        ids = np.arange(len(self.base.bias))
        adapters_f64 = adapters.astype(np.float64)
        down, up = (self._adapted(adapters_f64, layer, ids) for layer in (0, 1))
        return replace(self.base, down=down, up=up)

    def train(
        self, adapters: np.ndarray, optimizer: RowAdamW, run: pa.Table
    ) -> Iterator[dict]:
        """Update the adapters in place and yield one loss curve point per step."""
        interval = self.tuning.sync_steps
        round_index = run["round"][0].as_py()
        draws = np.empty_like(self._inclusion)
        for step, batches in _steps(run):
            num_pairs = sum(batch.shape[1] for batch in batches)
            loss = None
            lr = self.schedule.rate(round_index * interval + step % interval)
            if num_pairs:
                np.random.default_rng([self.tuning.seed, step]).random(out=draws)
                loss, rows, gradient = self._gradient(
                    adapters, batches, draws < self._inclusion
                )
                optimizer.step(rows, gradient, lr)
            yield {"step": step, "pairs": num_pairs, "learning_rate": lr, "loss": loss}

    @cached_property
    def _inclusion(self) -> np.ndarray:
        """Per-id negative sampling probability, from an equal mix of softmax(bias) and uniform."""
        prior = np.exp(self.base.bias - np.logaddexp.reduce(self.base.bias))
        return np.minimum(self.tuning.negatives * (prior + 1 / len(prior)) / 2, 1)

    def _gradient(
        self,
        adapters: np.ndarray,
        batches: Sequence[np.ndarray],
        is_sampled: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return a step's mean loss, the adapter rows it depends on, and their gradients."""
        tokens, targets = np.concatenate(batches, axis=1)
        contexts, context_index = _index_unique_ids(tokens, len(is_sampled))
        candidates, column_index = _index_unique_ids(
            np.append(targets, is_sampled.nonzero()), len(is_sampled)
        )
        ids = (contexts, candidates)
        weights = 1 / self._inclusion[candidates]
        weights[column_index[targets]] = 1
        down, up = (
            self._adapted(adapters, layer, ids[layer]).astype(np.float32)
            for layer in (0, 1)
        )
        bias = (self.base.bias[candidates] + np.log(weights)).astype(np.float32)
        # Append the bias as an extra column so that a single matmul computes the logits.
        down_with_ones = np.column_stack([down, np.ones(len(down), np.float32)])
        up_with_bias = np.column_stack([up, bias])

        loss = 0.0
        grad_down = np.zeros_like(down)
        grad_up = np.zeros_like(up)
        for batch in batches:
            context_rows = context_index[batch[0]]
            unique_rows, row_index = _index_unique_ids(context_rows, len(contexts))
            rows = row_index[context_rows]
            flat_indices = rows * len(candidates) + column_index[batch[1]]
            logits = down_with_ones.take(unique_rows, 0) @ up_with_bias.T
            logits -= logits.max(axis=1, keepdims=True)
            target_logits = logits.take(flat_indices)
            grad_logits = np.exp(logits, out=logits)
            normalizer = grad_logits.sum(axis=1)
            loss += (np.log(normalizer)[rows] - target_logits).sum(dtype=np.float64)
            grad_logits *= (np.bincount(rows) / normalizer).astype(np.float32)[:, None]
            np.subtract.at(grad_logits.ravel(), flat_indices, np.float32(1))
            grad_down[unique_rows] += grad_logits @ up
            grad_up += grad_logits.T @ down.take(unique_rows, 0)

        adapter_rows, adapter_grads = [], []
        for layer, grad_layer in enumerate([grad_down, grad_up]):
            left, right = self._rows(layer, ids[layer])
            adapter_rows += [left, right]
            adapter_grads += [
                grad_layer @ adapters[right],
                grad_layer.T @ adapters.take(left, 0),
            ]
        gradient = np.concatenate(adapter_grads) * (self._scale() / len(tokens))
        return float(loss / len(tokens)), np.concatenate(adapter_rows), gradient

    def _adapted(self, adapters: np.ndarray, layer: int, ids: np.ndarray) -> np.ndarray:
        left, right = self._rows(layer, ids)
        frozen = (self.base.down, self.base.up)[layer]
        return frozen.take(ids, 0) + adapters.take(left, 0) @ (
            self._scale() * adapters[right].T
        )

    def _rows(self, layer: int, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        vocab_size, width = self.base.down.shape
        offset = layer * (vocab_size + width)
        return offset + ids, offset + vocab_size + np.arange(width)

    def _scale(self) -> float:
        """Return the adapter scale. The square root keeps step size independent of model width."""
        rank = self.tuning.rank
        return self.tuning.alpha / rank / math.sqrt(self.base.down.shape[1] + rank)


def _steps(run: pa.Table) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each step of a run with its batches' token pairs, sorted by content for determinism."""
    input_ids = run["input_ids"].combine_chunks()
    ids = input_ids.values.to_numpy()
    bounds = list(pairwise(input_ids.offsets.to_pylist()))
    # Big-endian encoding preserves the numeric sort order of the ids.
    sort_keys = (ids[start:end].astype(">u4").tobytes() for start, end in bounds)
    records = sorted(
        zip(run["step"].to_pylist(), run["batch"].to_pylist(), sort_keys, bounds)
    )
    for step, rows in groupby(records, lambda row: row[0]):
        batches = groupby(rows, lambda row: row[1])
        yield step, [
            _extract_token_pairs([ids[slice(*row[3])] for row in batch])
            for _, batch in batches
        ]


def _extract_token_pairs(sequences: Sequence[np.ndarray]) -> np.ndarray:
    """Return all adjacent token pairs as a ``(2, n)`` array of context ids and target ids."""
    parts = [ids[:-1] for ids in sequences] + [ids[1:] for ids in sequences]
    return np.concatenate(parts, dtype=np.int64).reshape(2, -1)


def _index_unique_ids(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique ``ids`` in ascending order and an id-to-index lookup, without sorting."""
    is_present = np.zeros(size, bool)
    id_to_index = np.empty(size, np.int64)
    is_present[ids] = True
    (unique_ids,) = is_present.nonzero()
    id_to_index[unique_ids] = np.arange(len(unique_ids))
    return unique_ids, id_to_index


def _pack_run(run: pa.Table) -> pa.Table:
    """Serialize a run into one row so it can be read and shuffled without per-token overhead."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, run.schema, options=options) as stream:
        stream.write_table(run)
    records = [sink.getvalue().to_pybytes()]
    return pa.table(
        {"round": run["round"][:1], "run": run["run"][:1], "records": records}
    )


def _run_training_round(
    runs_df: DataFrame,
    num_tasks: int,
    trainer: Broadcast,
    adapters: np.ndarray,
    curve: str,
    submit: Callable[[Callable[[], object]], None],
) -> np.ndarray:
    """Run one round and return the mean of the workers' deltas, weighted by step count.

    Losses are appended to the ``curve`` path in the background via ``submit``, since the next round
    does not depend on them.
    """
    adapters_bc = runs_df.sparkSession.sparkContext.broadcast(adapters)
    rank = adapters.shape[1]
    sums_schema = (
        f"block int, rows binary, sums binary, steps bigint, {_LOSS_POINTS_SCHEMA}"
    )
    means_schema = f"rows binary, change binary, {_LOSS_POINTS_SCHEMA}"
    results = (
        runs_df.repartitionById(num_tasks, (F.col("run") % num_tasks).cast("int"))
        .mapInArrow(partial(_train_runs, trainer, adapters_bc), sums_schema)
        .repartitionById(num_tasks, "block")
        .groupBy("block")
        .applyInArrow(lambda block: _average_block_deltas(block, rank), means_schema)
    )
    with ExitStack() as cleanup:
        cleanup.callback(adapters_bc.destroy)
        cleanup.callback(results.unpersist)
        means = results.persist().drop("points").toArrow()
        submit(partial(_append_losses, results, curve, cleanup.pop_all()))
    delta = np.zeros_like(adapters)
    rows = _concat_buffers(means["rows"], np.int64)
    delta[rows] = _concat_buffers(means["change"], np.float32).reshape(-1, rank)
    return delta


def _append_losses(results: DataFrame, curve: str, held: ExitStack) -> None:
    """Append a round's losses to the ``curve`` path, then release the resources in ``held``."""
    with held:
        results.select(F.inline("points")).coalesce(1).write.mode("append").parquet(
            curve
        )


def _train_runs(
    trainer: Broadcast, start: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train each run from the ``start`` adapters and sum the step-weighted deltas of updated rows.

    The sums are fixed-point integers, so the result is independent of partitioning and run order.
    """
    adapters = start.value.copy()
    sums = np.zeros(start.value.shape, np.int64)
    points = []
    optimizer = RowAdamW(adapters, trainer.value.schedule.weight_decay)
    updated = np.zeros(len(adapters), bool)
    for payload in (payload for batch in batches for payload in batch["records"]):
        run = pa.ipc.open_stream(payload.as_buffer()).read_all()
        run_points = list(trainer.value.train(adapters, optimizer, run))
        rows = optimizer.restart()
        delta = adapters[rows] - start.value[rows]
        sums[rows] += (delta * _FIXED_POINT_SCALE).astype(np.int64) * len(run_points)
        adapters[rows], updated[rows] = start.value[rows], True
        points += run_points
    if not points:
        return
    offsets = range(0, len(updated), _ROWS_PER_BLOCK)
    blocks = [i + np.flatnonzero(updated[i : i + _ROWS_PER_BLOCK]) for i in offsets]
    point_type = pa.struct(
        zip(points[0], [pa.int64(), pa.int64(), pa.float64(), pa.float64()])
    )
    columns = {
        "block": pa.array(range(len(blocks)), pa.int32()),
        "rows": [rows.tobytes() for rows in blocks],
        "sums": [sums[rows].tobytes() for rows in blocks],
        "steps": [len(points)] * len(blocks),
        "points": pa.array([points] + [[]] * (len(blocks) - 1), pa.list_(point_type)),
    }
    yield pa.record_batch(columns)


def _average_block_deltas(block: pa.Table, rank: int) -> pa.Table:
    """Combine the partial sums of all tasks into the mean delta of each updated row in a block."""
    updated_rows = np.unique(_concat_buffers(block["rows"], np.int64))
    total = np.zeros((len(updated_rows), rank), np.int64)
    for rows, sums in zip(block["rows"], block["sums"], strict=True):
        indices = updated_rows.searchsorted(np.frombuffer(rows.as_py(), np.int64))
        total[indices] += np.frombuffer(sums.as_py(), np.int64).reshape(-1, rank)
    mean = (total / (_FIXED_POINT_SCALE * sum(block["steps"].to_pylist()))).astype(
        np.float32
    )
    flat_points = block["points"].combine_chunks().flatten()
    points = pa.ListArray.from_arrays([0, len(flat_points)], flat_points)
    return pa.table(
        {"rows": [updated_rows.tobytes()], "change": [mean.tobytes()], "points": points}
    )


def _concat_buffers(buffers: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(buffers.to_pylist()), dtype)
