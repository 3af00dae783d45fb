"""Test benchmark phrase matching against a brute-force sliding-window search."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpus import documents, assign_doc_ids, generate_words
from tests.support.compare import to_tuples
from tuneprep.llm import queries
from tuneprep.llm.words import Words
from tuneprep.llm.wu_manber import PhraseMatcher

BENCHMARK_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ["n_words", "n_hit", "item_ids", "contaminated"]


@settings(deadline=None)
@given(st.integers(1, 13), st.integers(3, 30), st.integers(0, 999))
def test_wu_manber_shifts_do_not_skip_matches(length, vocabulary, seed):
    source = generate_words(seed, length + 5, vocabulary)
    texts = [
        generate_words(seed + 1, 300, vocabulary) + source[:-3],
        source[-3:] + source,
        [],
    ]
    matcher = PhraseMatcher(
        Words.of(pa.array([" ".join(source)])), np.arange(6), length
    )
    words = Words.of(pa.array(map(" ".join, texts)))
    expected = [
        (text_offset + start, phrase_id)
        for text_offset, text in zip(words.bounds, texts)
        for start, window in enumerate(plain.sliding_windows(text, length))
        for phrase_id, phrase in enumerate(plain.sliding_windows(source, length))
        if window == phrase
    ]
    assert sorted(zip(*matcher.search(words))) == expected
