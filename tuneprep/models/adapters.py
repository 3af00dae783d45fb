"""Full-batch training of a low-rank adapter on top of a unigram model.

Each optimizer update is one Spark job that computes the exact gradient over all token pairs.
"""

import logging

import numpy as np
from pyspark.sql import DataFrame

from tuneprep.arguments import require_positive
from tuneprep.defaults import ADAPTER_RANK, SEED
from tuneprep.models.factor_model import (
    MAX_PARAMETERS,
    FactorModel,
    ModelSlice,
    validate_model_size,
)
from tuneprep.models.gradients import TrainingPairs
from tuneprep.models.optimizer import AdamW, Schedule
from tuneprep.models.pair_counts import count_pairs
from tuneprep.models.vocabulary import Vocabulary

DEFAULT_ADAPTER_SCHEDULE = Schedule(updates=10, learning_rate=0.35)
MAX_LOSS_RATIO = 0.8

_INIT_STDDEV = 0.1
_MIN_LOSS_IMPROVEMENT = 0.01

log = logging.getLogger(__name__)


def train_low_rank_adapter(
    sequences: DataFrame,
    vocabulary: Vocabulary,
    rank: int = ADAPTER_RANK,
    schedule: Schedule = DEFAULT_ADAPTER_SCHEDULE,
    seed: int = SEED,
    max_loss_ratio: float = MAX_LOSS_RATIO,
    max_parameters: int = MAX_PARAMETERS,
) -> tuple[FactorModel, np.ndarray]:
    """Train a low-rank adapter that conditions a frozen unigram model on the previous token.

    Every update uses all token pairs in ``input_ids``. The schedule repeats until the training loss
    is at most ``max_loss_ratio`` times the base model's; a plateau above that raises RuntimeError.
    Returns the adapted model, whose bias is the frozen unigram model, and the token ids that occur
    in a pair. The factors of all other ids are zero.
    """
    require_positive(rank=rank, max_loss_ratio=max_loss_ratio)
    validate_model_size(vocabulary.size, rank, max_parameters)
    with TrainingPairs(count_pairs(sequences)) as pairs:
        frequency = np.ones(vocabulary.size)
        frequency[pairs.ids] += pairs.ends
        factors = np.zeros((2, vocabulary.size, rank))
        base = FactorModel(
            np.log(frequency / frequency.sum()), *factors, vocabulary.eos_id
        )

        adapter = base.part(pairs.ids)
        adapter.down[:] = np.random.default_rng(seed).normal(
            0, _INIT_STDDEV, adapter.down.shape
        )
        if len(pairs.ids):
            base_loss = -np.average(base.bias[pairs.ids], weights=pairs.ends)
            _run_gradient_descent(
                adapter, pairs, schedule, goal=max_loss_ratio * base_loss
            )
    return base.plus(adapter.ids, adapter.down, adapter.up), adapter.ids


def _run_gradient_descent(
    adapter: ModelSlice, pairs: TrainingPairs, schedule: Schedule, goal: float
) -> None:
    optimizer = AdamW([adapter.down, adapter.up], schedule.weight_decay)
    gradient = pairs.gradient(adapter)
    while True:
        previous_loss = gradient.loss
        for update in range(schedule.updates):
            optimizer.step([gradient.down, gradient.up], schedule.rate(update))
            gradient = pairs.gradient(adapter)
            log.info(
                "Pass %d of %d: loss %.4f", update + 1, schedule.updates, gradient.loss
            )
        if gradient.loss <= goal:
            return
        if not gradient.loss < (1 - _MIN_LOSS_IMPROVEMENT) * previous_loss:
            raise RuntimeError(
                f"the loss stalls at {gradient.loss:.4f}; {goal:.4f} is required"
            )
