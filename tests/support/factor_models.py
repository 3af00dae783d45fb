"""Randomly initialized factor models and a brute-force reference loss."""

import math
from collections import Counter

import numpy as np

from tuneprep.models.factor_model import FactorModel


def compute_model_loss(model: FactorModel, bigram_counts: Counter) -> float:
    log_normalizers = {
        a: math.log(np.exp(model.bias + model.up @ model.down[a]).sum())
        for a in {a for a, _ in bigram_counts}
    }
    neg_log_likelihoods = (
        count * (log_normalizers[a] - model.bias[b] - model.down[a] @ model.up[b])
        for (a, b), count in bigram_counts.items()
    )
    return sum(neg_log_likelihoods) / bigram_counts.total()


def make_random_model(vocab_size: int, dim: int) -> FactorModel:
    rng = np.random.default_rng(0)
    return FactorModel(
        rng.normal(size=vocab_size),
        *rng.normal(0, 0.3, (2, vocab_size, dim)),
        vocab_size - 1
    )
