"""Test the Jaccard similarity join and connected components against an all-pairs comparison."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_words,
    assign_doc_ids,
    generate_words,
)
from tests.support.compare import to_tuples
from tuneprep.llm import queries
from tuneprep.llm.jaccard import (
    JaccardSettings,
    count_links,
    find_near_duplicate_groups,
    find_similar_sets,
)
from tuneprep.llm.shingles import compute_segment_signatures


def make_near_duplicates() -> list[tuple]:
    """Build clusters (originals omitted), an edit chain, small-vocabulary texts and borderline pairs."""
    texts = [
        mutate_words(generate_words(n, n), 1 + i % 4, i)
        for n in (30, 70, 150)
        for i in range(25)
    ]
    chain = [generate_words(1, 100)]
    for step in range(20):
        chain.append(mutate_words(chain[-1], 1, step))
    unique_words = [f"n{i}" for i in range(22)]
    long_text = generate_words(2, 30_000)
    small_vocab_texts = [generate_words(i, 25, vocabulary=3) for i in range(40)]
    borderline = [unique_words, unique_words[:20], unique_words[3:]]
    texts += [
        *chain,
        *small_vocab_texts,
        *borderline,
        long_text,
        mutate_words(long_text, 50, 0),
        *EDGE_CASE_TEXTS * 2,
    ]
    return assign_doc_ids(texts)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 400),
    st.sampled_from([3, 5, 8, 9, 10]),
    st.floats(0, 1),
    st.integers(0, 99),
)
def test_sets_at_threshold_share_a_signature(n_common, tenths, split_ratio, seed):
    n_differing = n_common * (10 - tenths) // tenths
    hashes = np.random.default_rng(seed).integers(
        2**64, size=n_common + n_differing, dtype=np.uint64
    )
    split_index = round(n_differing * split_ratio)
    sets = np.sort(hashes[: split_index + n_common]), np.sort(hashes[split_index:])
    assert np.intersect1d(
        *(compute_segment_signatures(s, Fraction(tenths, 10)) for s in sets)
    ).size


@pytest.mark.parametrize(
    "bad", [{"threshold": 0}, {"threshold": 1.1}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(bad):
    with pytest.raises(ValueError):
        JaccardSettings(**bad)
