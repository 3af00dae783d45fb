"""A minimal neural next-token model: an embedding, an output layer and a bias."""

from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Model size is capped because every worker holds a full copy. It depends only on the vocabulary
# size and embedding width, not on the amount of training data.
MAX_PARAMETERS = 2**26

_IDS_PER_BLOCK = 256
_CONTEXT_CACHE_SIZE = 2**15
_BLOCK_CACHE_SIZE = 2**13


@dataclass(frozen=True, eq=False)
class ModelSlice:
    """The rows of a factor model needed for training, for the token ``ids`` in ascending order.

    The logits of all other ids are context-independent, so they collapse into the single logit
    ``rest``, their log-sum-exp.
    """

    ids: np.ndarray
    bias: np.ndarray
    down: np.ndarray
    up: np.ndarray
    rest: float


@dataclass(frozen=True, eq=False)
class FactorModel:
    """A bigram model where the logit of token ``b`` after ``a`` is ``bias[b] + down[a] @ up[b]``.

    Implements ``NextTokenModel`` for use in generation jobs. The state is the last token id.
    """

    bias: np.ndarray
    down: np.ndarray
    up: np.ndarray
    eos_id: int
    batch_rows: ClassVar[int] = 64

    def start(self, prompts: Sequence[np.ndarray]) -> np.ndarray:
        return np.array([ids[-1] if len(ids) else self.eos_id for ids in prompts])

    def candidates(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        logits = self.bias + self.down[state] @ self.up.T
        return np.broadcast_to(np.arange(len(self.bias)), logits.shape), logits

    def advance(self, state: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return ids

    def sampler(self) -> Callable[[int, float, float], int]:
        """Return a next-token sampler taking the last id, a temperature and a uniform random value.

        Each context's unnormalized CDF over blocks of ids is cached, so only the first sample for a
        context scores the full vocabulary. Later samples score a single block, unless that block
        is also cached.
        """
        starts = np.arange(0, len(self.bias), _IDS_PER_BLOCK)

        @lru_cache(_CONTEXT_CACHE_SIZE)
        def get_block_cdf(
            token: int, temperature: float
        ) -> tuple[int, float, memoryview | None]:
            logits = self._logits(token)
            top_id = int(logits.argmax())
            if not temperature:
                return top_id, logits[top_id], None
            masses = np.add.reduceat(
                np.exp((logits - logits[top_id]) / temperature), starts
            )
            return top_id, logits[top_id], np.concatenate([[0], masses.cumsum()]).data

        @lru_cache(_BLOCK_CACHE_SIZE)
        def get_id_cdf(
            token: int, temperature: float, max_logit: float, start: int
        ) -> memoryview:
            logits = self._logits(token, slice(start, start + _IDS_PER_BLOCK))
            return np.exp((logits - max_logit) / temperature).cumsum()[:-1].data

        def sample(token: int, temperature: float, uniform: float) -> int:
            top_id, max_logit, block_cdf = get_block_cdf(token, temperature)
            if block_cdf is None:
                return top_id
            threshold = uniform * block_cdf[-1]
            block = bisect_right(block_cdf, threshold) - 1
            start = block * _IDS_PER_BLOCK
            remainder = threshold - block_cdf[block]
            return start + bisect_right(
                get_id_cdf(token, temperature, max_logit, start), remainder
            )

        return sample

    def log_normalizer(self, token: int) -> float:
        """Return the log-sum-exp of all next-token logits given ``token``."""
        logits = self._logits(token)
        max_logit = logits.max()
        return max_logit + np.log(np.exp(logits - max_logit).sum())

    def pair_logits(self, tokens: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return self.bias[targets] + (self.down[tokens] * self.up[targets]).sum(axis=1)

    def _logits(self, token: int, ids: slice = slice(None)) -> np.ndarray:
        return self.bias[ids] + self.up[ids] @ self.down[token]

    def part(self, token_ids: np.ndarray) -> ModelSlice:
        """Return a float32 copy of the rows for ``token_ids`` and any id with nonzero ``up``."""
        vocab_size = len(self.bias)
        if token_ids.max(initial=0) >= vocab_size:
            raise ValueError(
                f"the text holds ids beyond the model's vocabulary of {vocab_size}"
            )
        active = self.up.any(axis=1)
        active[token_ids] = True
        rows = (
            values[active].astype(np.float32)
            for values in (self.bias, self.down, self.up)
        )
        inactive_logit = float(np.logaddexp.reduce(self.bias[~active]))
        return ModelSlice(np.flatnonzero(active), *rows, inactive_logit)

    def plus(
        self, ids: np.ndarray, down_delta: np.ndarray, up_delta: np.ndarray
    ) -> "FactorModel":
        """Return a copy of the model with the deltas added to the rows for ``ids``."""
        updated = replace(self, down=self.down.copy(), up=self.up.copy())
        updated.down[ids] += down_delta
        updated.up[ids] += up_delta
        return updated

    def to_table(self, spark: SparkSession, ids: np.ndarray | None = None) -> DataFrame:
        """Return a ``token, bias, down, up`` DataFrame for the given ids (all ids by default)."""
        ids = np.arange(len(self.bias)) if ids is None else ids
        columns = {
            "token": ids.astype(np.int32),
            "bias": self.bias[ids],
            "down": as_list_array(self.down[ids]),
            "up": as_list_array(self.up[ids]),
        }
        return spark.createDataFrame(pa.table(columns))

    @classmethod
    def from_table(
        cls, table: DataFrame, eos_id: int, max_parameters: int = MAX_PARAMETERS
    ) -> "FactorModel":
        """Load a model from a table with one row per vocabulary id."""
        vocab_size, width = table.agg(F.count("*"), F.max(F.array_size("down"))).first()
        if not vocab_size:
            raise ValueError("the model table is empty")
        validate_model_size(vocab_size, width, max_parameters)
        rows = table.select("token", "bias", "down", "up").toArrow().sort_by("token")
        if not np.array_equal(rows["token"], np.arange(vocab_size)):
            raise ValueError(
                "a model table needs exactly one row for each id, counted from 0"
            )
        down, up = (as_matrix(rows[name], width) for name in ("down", "up"))
        return cls(rows["bias"].to_numpy(), down, up, eos_id)


def validate_model_size(vocabulary_size: int, width: int, max_parameters: int) -> None:
    num_params = vocabulary_size * (2 * width + 1)
    if num_params > max_parameters:
        raise ValueError(
            f"the model has {num_params} parameters; the limit is {max_parameters}"
        )


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def as_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)
