"""Adam with decoupled weight decay (AdamW) and a linear learning-rate schedule."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tuneprep.arguments import require_non_negative, require_positive

# Training makes few updates on very large batches, so the decay rates (betas) are lower than usual.
_MOMENTUM_DECAY = 0.5
_SCALE_DECAY = 0.9
_EPSILON = 1e-12


@dataclass(frozen=True)
class Schedule:
    """Linear warmup to ``learning_rate`` over ``warmup`` updates, then linear decay towards 0."""

    updates: int
    learning_rate: float
    warmup: int = 0
    weight_decay: float = 0.01

    def __post_init__(self):
        require_positive(updates=self.updates, learning_rate=self.learning_rate)
        require_non_negative(warmup=self.warmup, weight_decay=self.weight_decay)

    def rate(self, update: int) -> float:
        if update < self.warmup:
            return self.learning_rate * (update + 1) / (self.warmup + 1)
        return (
            self.learning_rate * (self.updates - update) / (self.updates - self.warmup)
        )


class AdamW:
    """AdamW optimizer that updates the given parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], weight_decay: float):
        self._slots = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._weight_decay = weight_decay
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], lr: float) -> None:
        self._steps += 1
        for (parameter, exp_avg, exp_avg_sq), gradient in zip(
            self._slots, gradients, strict=True
        ):
            exp_avg += (1 - _MOMENTUM_DECAY) * (gradient - exp_avg)
            exp_avg_sq += (1 - _SCALE_DECAY) * (gradient**2 - exp_avg_sq)
            corrected_avg = exp_avg / (1 - _MOMENTUM_DECAY**self._steps)
            denom = np.sqrt(exp_avg_sq / (1 - _SCALE_DECAY**self._steps)) + _EPSILON
            parameter -= lr * (corrected_avg / denom + self._weight_decay * parameter)


class RowAdamW:
    """Sparse AdamW for many small steps on a large matrix. Updates only the given rows in place."""

    _DECAYS = (0.9, 0.99)
    # Large enough to suppress updates to rows with near-zero gradients.
    _EPSILON = 1e-5

    def __init__(self, matrix: np.ndarray, weight_decay: float):
        self._matrix = matrix
        self._weight_decay = weight_decay
        self._momentum = np.zeros_like(matrix)
        self._scale = np.zeros_like(matrix)
        self._steps = np.zeros((len(matrix), 1), matrix.dtype)

    def step(self, rows: np.ndarray, gradient: np.ndarray, lr: float) -> None:
        beta1, beta2 = self._DECAYS
        state = self._matrix, self._momentum, self._scale, self._steps
        weights, exp_avg, exp_avg_sq, steps = (array.take(rows, 0) for array in state)
        steps = self._steps[rows] = steps + 1
        exp_avg = self._momentum[rows] = beta1 * exp_avg + (1 - beta1) * gradient
        exp_avg_sq = self._scale[rows] = beta2 * exp_avg_sq + (1 - beta2) * gradient**2
        denom = np.sqrt(exp_avg_sq / (1 - beta2**steps)) + self._EPSILON
        update = exp_avg / (1 - beta1**steps) / denom
        self._matrix[rows] = weights - lr * (update + self._weight_decay * weights)

    def restart(self) -> np.ndarray:
        """Reset the optimizer state and return the indices of rows updated since the last reset."""
        rows = np.flatnonzero(self._steps)
        self._momentum[rows] = self._scale[rows] = self._steps[rows] = 0
        return rows
