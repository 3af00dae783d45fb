"""What a Python worker holds while it works through one large Arrow batch."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tuneprep.functions import tokens
from tuneprep.models.sampling import generate_token_ids
from tuneprep.models.slot_model import SlotModel

MB = 2**20


@pytest.fixture
def direct(monkeypatch, vocabulary):
    """The token functions, taking and giving Arrow arrays in this process instead of columns."""
    # A worker builds its tokenizer once, so that is no part of what a batch costs.
    vocabulary.encode([""])
    monkeypatch.setattr(tokens.F, "arrow_udf", lambda _: lambda function: function)
    monkeypatch.setattr(tokens.F, "make_valid_utf8", lambda texts: texts)
    return tokens


@pytest.fixture(scope="module")
def texts() -> pa.Array:
    distinct = [f"Text {n} goes" + " on and on" * 100 for n in range(10_000)]
    return pa.array([None, "", *distinct, "long " * 60_000, None, distinct[0]])


def measure_peak_memory(work):
    """The result of ``work``, and the most bytes that Python and numpy held for it."""
    pa.array([0]).to_pandas()
    tracemalloc.start()
    try:
        return work(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_many_prompts_are_continued_a_few_at_a_time():
    model = SlotModel(np.arange(251).reshape(-1, 1), np.zeros((251, 1)), eos_id=999)
    prompts = np.arange(10_000).reshape(-1, 1)
    zeros = np.zeros(10_000)
    generated = generate_token_ids(model, prompts, zeros, zeros, 200)
    starts, peak = measure_peak_memory(
        lambda: [(int(ids[0]), len(ids)) for ids in generated]
    )
    assert starts == [(n % 251, 200) for n in range(10_000)]
    assert peak < 10 * MB
