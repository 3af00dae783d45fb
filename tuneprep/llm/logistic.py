"""Multinomial logistic regression on sparse binary features, for a bounded number of examples."""

from collections.abc import Sequence

import numpy as np


class SparseRows:
    """A sparse binary matrix, built from the nonzero column indices of each row."""

    def __init__(self, rows: Sequence[Sequence[int]], width: int):
        self.height, self.width = len(rows), width
        self._rows = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
        self._columns = np.array([column for row in rows for column in row], np.int64)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each class's weight vector with each row."""
        return np.array(
            [np.bincount(self._rows, w[self._columns], self.height) for w in weights]
        )

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.array(
            [np.bincount(self._columns, v[self._rows], self.width) for v in values]
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits, with one row per class, to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def fit_weights(
    examples: SparseRows,
    labels: np.ndarray,
    num_classes: int,
    l2: float = 1e-4,
    steps: int = 300,
) -> np.ndarray:
    """Fit one row of weights per class using gradient descent with momentum."""
    targets = np.eye(num_classes)[:, labels]
    weights, velocity = np.zeros((2, num_classes, examples.width))
    for _ in range(steps):
        errors = (softmax(examples.times(weights)) - targets) / examples.height
        velocity = 0.9 * velocity - examples.transposed_times(errors) - l2 * weights
        weights += velocity
    return weights


def calibrate(
    logits: np.ndarray, labels: np.ndarray, shifted: int
) -> tuple[float, float]:
    """Grid-search a logit scale and a shift for class ``shifted`` to minimize held-out log loss.

    As in Platt scaling, labels are smoothed by the equivalent of one example, so that a perfectly
    classified held-out set does not push the scale toward infinity.
    """
    if not len(labels):
        return 1.0, 0.0
    identity = np.eye(len(logits))
    smoothing = 1 / (len(labels) + 2)
    targets = identity[:, labels] * (1 - smoothing) + smoothing / len(logits)

    def log_loss(params: tuple[float, float]) -> float:
        probs = softmax(params[0] * logits + params[1] * identity[:, [shifted]])
        return -(targets * np.log(probs + 1e-300)).sum()

    scales = np.geomspace(0.25, 4, 17).tolist()
    shifts = np.linspace(-3, 3, 13).tolist()
    return min(((scale, shift) for scale in scales for shift in shifts), key=log_loss)
