"""Test generation and model output parsing against a token-by-token Python reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.support.compare import to_tuples
from tests.support.edge_rows import EDGE_ROWS
from tests.support.tables import make_df
from tuneprep.models import slot_model
from tuneprep.models.sampling import generate_token_ids
from tuneprep.operators.completions import add_response
from tuneprep.operators.generation import batch_generate, encode_prompts
from tuneprep.operators.tokens import tokenize
from tuneprep.queries import generation as queries


def make_edge_case_df(spark, table_name):
    return make_df(spark, EDGE_ROWS[table_name], table_name)


def test_sampled_tokens_follow_temperature_scaled_softmax():
    logits = np.array([1.0, 0.0, -1.0, -np.inf])
    model = slot_model.SlotModel(
        np.tile([1, 2, 3, 4], (251, 1)), np.tile(logits, (251, 1)), 9
    )
    samples = generate_token_ids(
        model, [np.array([1])] * 500, np.full(500, 0.7), np.arange(500), 200
    )
    freqs = np.bincount(np.concatenate(list(samples)), minlength=5)[1:] / 100_000
    assert freqs == pytest.approx(
        np.exp(logits / 0.7) / np.exp(logits / 0.7).sum(), abs=0.005
    )
