"""Threshold decision lists, learned by sequential covering (Fürnkranz and Widmer, 1994).

Each rule is grown on two thirds of the examples that no earlier rule covers, one condition at a
time, and then pruned on the remaining third.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tuneprep.defaults import SEED

_Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Column] | _Examples):
        """Evaluate the condition on Spark columns or NumPy arrays."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. ``support`` counts matches not covered by earlier rules."""

    conditions: tuple[Condition, ...]
    support: int = 0
    precision: float = 1.0

    def holds(self, features: Mapping[str, Column] | _Examples):
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a ``CASE`` expression that returns the first matching rule as a string, or null."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    examples: _Examples,
    labels: np.ndarray,
    max_conditions: int = 4,
    min_support: int = 5,
    min_precision: float = 0.7,
    seed: int = SEED,
) -> list[Rule]:
    """Learn rules covering the positive examples until support or precision drops too low."""
    rng, rules = np.random.default_rng(seed), []
    while labels.sum() >= min_support:
        holdout = _stratified_holdout_mask(labels, rng)
        unpruned = _grow_rule(
            _select_examples(examples, ~holdout), labels[~holdout], max_conditions
        )
        conditions = _prune_rule(
            unpruned, _select_examples(examples, holdout), labels[holdout]
        )
        if not conditions:
            break
        covered = Rule(conditions).holds(examples)
        rule = Rule(conditions, int(covered.sum()), float(labels[covered].mean()))
        if rule.support < min_support or rule.precision < min_precision:
            break
        rules.append(rule)
        examples = _select_examples(examples, ~covered)
        labels = labels[~covered]
    return rules


def _grow_rule(
    examples: _Examples, labels: np.ndarray, max_conditions: int
) -> tuple[Condition, ...]:
    conditions = []
    while len(conditions) < max_conditions and labels.any() and not labels.all():
        splits = [
            split
            for item in examples.items()
            for split in _find_best_splits(*item, labels)
        ]
        gain, condition = max(splits, key=operator.itemgetter(0), default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(examples)
        examples, labels = _select_examples(examples, covered), labels[covered]
    return tuple(conditions)


def _find_best_splits(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, Condition]]:
    """Find the best upper and lower bound by FOIL gain, each midway between two observed values."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    positives = np.cumsum(np.bincount(inverse, labels))[:-1]
    covered = np.cumsum(np.bincount(inverse))[:-1]
    counts = {
        False: (positives, covered),
        True: (labels.sum() - positives, len(values) - covered),
    }
    splits = []
    for above, (p, n) in counts.items():
        gains = p * np.log2(np.maximum(p, 1) / n / labels.mean())
        i = int(gains.argmax())
        splits.append(
            (
                gains[i],
                Condition(feature, above, float(unique_values[i : i + 2].mean())),
            )
        )
    return splits


def _prune_rule(
    conditions: tuple[Condition, ...], examples: _Examples, labels: np.ndarray
) -> tuple[Condition, ...]:
    """Return the shortest rule prefix with the best holdout score; empty if none scores above 0."""
    scores = np.where(labels, 1, -1)
    prefixes = [conditions[:n] for n in range(len(conditions) + 1)]
    return max(
        prefixes,
        key=lambda prefix: scores[Rule(prefix).holds(examples)].sum() if prefix else 0,
    )


def _stratified_holdout_mask(
    labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    mask = np.zeros(len(labels), bool)
    mask[np.lexsort((rng.random(len(labels)), labels))[::3]] = True
    return mask


def _select_examples(examples: _Examples, mask: np.ndarray) -> _Examples:
    return {name: values[mask] for name, values in examples.items()}
