"""Next-token models stored as a table of ``weight_set, slot, next_token, logit``."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 251
# A weight set has at most one row per slot and token ID: 12.6 million for a vocabulary of 50,257.
MAX_WEIGHT_ROWS = 20_000_000
_LOGITS_PER_BATCH = 2**22

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class SlotModel:
    """A model that looks up next-token candidates by hashing a sequence to a slot.

    The slot is the sum of 1-based position times token ID, modulo 251. ``ids`` and ``logits`` have
    one row per slot. The state of a sequence is its slot and length.
    """

    ids: np.ndarray
    logits: np.ndarray
    eos_id: int

    @property
    def batch_rows(self) -> int:
        return max(1, _LOGITS_PER_BATCH // self.ids.shape[1])

    def start(self, prompts: Sequence[np.ndarray]) -> np.ndarray:
        return np.array(
            [
                (np.arange(1, len(ids) + 1) @ (ids % SLOTS) % SLOTS, len(ids))
                for ids in prompts
            ]
        )

    def candidates(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.ids[state[:, 0]], self.logits[state[:, 0]]

    def advance(self, state: np.ndarray, ids: np.ndarray) -> np.ndarray:
        lengths = state[:, 1] + 1
        return np.column_stack([(state[:, 0] + lengths * ids) % SLOTS, lengths])


def load_slot_model(
    weights: DataFrame, weight_set: str, eos_id: int, max_rows: int = MAX_WEIGHT_ROWS
) -> SlotModel:
    """Load the model for a single weight set."""
    table = _collect_weights(
        weights.filter(F.col("weight_set") == weight_set), max_rows
    )
    if not table.num_rows:
        log.warning(
            "Weight set %r has no rows, so it will generate nothing", weight_set
        )
    return _build_slot_model(table, eos_id)


def load_slot_models(
    weights: DataFrame, eos_id: int, max_rows: int = MAX_WEIGHT_ROWS
) -> dict[str, SlotModel]:
    """Load one model per weight set, keyed by name."""
    table = _collect_weights(weights, max_rows)
    return {
        name: _build_slot_model(table.filter(pc.field("weight_set") == name), eos_id)
        for name in table["weight_set"].unique().to_pylist()
    }


def _collect_weights(weights: DataFrame, max_rows: int) -> pa.Table:
    """Collect weights to the driver, enforcing ``max_rows`` as every worker needs a full copy."""
    valid_weights = weights.filter(F.col("slot").between(0, SLOTS - 1))
    table = valid_weights.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(
            f"more than {max_rows} weight rows; "
            "pass a NextTokenModel that loads its own weights on the executors"
        )
    return table.sort_by([("slot", "ascending"), ("next_token", "ascending")])


def _build_slot_model(table: pa.Table, eos_id: int) -> SlotModel:
    slots = table["slot"].to_numpy()
    col_indices = np.arange(len(slots)) - np.searchsorted(slots, slots)
    shape = (SLOTS, col_indices.max(initial=0) + 1)
    ids = np.zeros(shape, np.int32)
    logits = np.full(shape, -np.inf)
    ids[slots, col_indices] = table["next_token"].to_numpy()
    logits[slots, col_indices] = table["logit"].to_numpy()
    return SlotModel(ids, logits, eos_id)
