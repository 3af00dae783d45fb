"""Test word tokenization, hashing and block packing within a task."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS
from tuneprep.llm.blocks import BlockShuffle
from tuneprep.llm.words import CHUNK_BYTES, Words, iter_chunk_slices, distinct_hashes

TEXTS_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_TEXTS) | st.text("aAé😀\x00. \n", max_size=60), max_size=8
)


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 40) | st.integers(2**64 - 40, 2**64 - 1) | st.integers(0, 2**63)
    )
)
def test_hashes_differing_only_in_low_bits_are_distinct_and_sorted(hashes):
    distinct, inverse_indices = distinct_hashes(np.array(hashes, np.uint64))
    assert distinct.tolist() == sorted(set(hashes))
    assert distinct[inverse_indices].tolist() == hashes


@settings(deadline=None)
@given(
    TEXTS_STRATEGY,
    st.sampled_from(
        [
            (plain.WORD_PATTERN, False),
            (plain.WORD_PATTERN, True),
            (plain.BARE_WORD_PATTERN, True),
        ]
    ),
)
def test_tokens_match_regex_and_share_hash_only_if_equal(texts, options):
    words = Words.of(pa.array(texts, pa.string()), *options)
    expected = [plain.words(text, options[1], options[0]) for text in texts]
    tokens = words.spelled(np.arange(words.bounds[-1])).cast(pa.string()).to_pylist()
    assert tokens == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


def test_spans_do_not_cross_text_boundaries():
    words = Words.of(pa.array(["a b c", None, "d e f"]))
    spans = words.spans(np.array([1, 0, 1, 1, 1, 0], bool)).to_pylist()
    assert [[tuple(s.values()) for s in row] for row in spans] == [
        [(0, 1), (2, 3)],
        [],
        [(0, 2)],
    ]


def test_chunks_cover_all_texts_without_splitting_them():
    texts = pa.array(
        ["a" * (CHUNK_BYTES // 2)] * 3 + [None, "b" * (3 * CHUNK_BYTES), "c"]
    )
    assert list(iter_chunk_slices(texts)) == [slice(0, 2), slice(2, 5), slice(5, 6)]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 70_000), st.integers(-(2**63), 2**63 - 1)), max_size=30
    )
)
def test_block_shuffle_partitions_records_by_bucket(records):
    buckets, values = np.array(records, np.int64).reshape(-1, 2).T
    shuffle = BlockShuffle(70_001, [np.int64, bool], fan_out=2**17)
    packed = shuffle.pack(buckets, values, values > 0)
    unpacked = []
    for i, bucket in enumerate(packed["bucket"].to_pylist()):
        block_values, is_positive = shuffle.unpack([packed[i : i + 1]])
        assert (is_positive == (block_values > 0)).all()
        unpacked += [(bucket, value) for value in block_values.tolist()]
    assert sorted(unpacked) == sorted(records)
