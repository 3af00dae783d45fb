"""Test text statistics against a Python reference, and learned rules for held-out accuracy."""

import numpy as np
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.corpus import documents, assign_doc_ids
from tests.support.compare import to_tuples
from tuneprep.llm import queries
from tuneprep.llm.decision_lists import learn_rules
from tuneprep.llm.quality import apply_quality_rules, learn_quality_rules

STATISTICS_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id bigint, quality int"


def test_sequential_covering_recovers_conjunction_and_threshold_from_noisy_labels():
    def make_dataset(seed: int) -> tuple[dict, np.ndarray]:
        x, y, z, noise = np.random.default_rng(seed).random((4, 3000))
        return {"x": x, "y": y, "z": z, "noise": noise}, (x > 0.6) & (y <= 0.4) | (
            z > 0.9
        )

    x_train, y_train = make_dataset(0)
    rules = learn_rules(
        x_train, y_train ^ (np.random.default_rng(2).random(3000) < 0.04)
    )
    x_test, y_test = make_dataset(1)
    assert (
        np.mean(np.any([rule.holds(x_test) for rule in rules], axis=0) == y_test) > 0.98
    )
    assert sum(len(rule.conditions) for rule in rules) <= 6
