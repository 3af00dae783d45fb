"""Tests that compare the vocabulary backends with their underlying tokenizer libraries."""

import base64
import io
import os
import random
from pathlib import Path

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor, SentencePieceTrainer
from tuneprep.models.vocabulary import _SentencePieceBackend, _TokenCountCache
from tuneprep.queries.tokens import compare_vocabularies

# The standard pre-tokenization regex for byte-level BPE.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def make_edge_case_texts() -> list[str]:
    """Generate synthetic texts that exercise word-boundary edge cases."""
    parts = [
        *"   \u2581\n\t\xa0\x00.7ab",
        "the",
        "of the",
        "<s>",
        "日本",
        "😀",
        " " * 17,
    ]
    rng = random.Random(0)
    return ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)]


def test_sentencepiece_count_is_exact_and_caches_repeated_words(monkeypatch):
    encode_calls = []
    original_encode = SentencePieceProcessor.encode
    monkeypatch.setattr(
        SentencePieceProcessor,
        "encode",
        lambda self, text: encode_calls.append(text) or original_encode(self, text),
    )
    backend = _SentencePieceBackend(
        Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    )
    assert [
        backend.count(text, True) for text in ("to be or not to be", "not to be")
    ] == [6, 3]
    assert encode_calls == ["to", "be", "or", "not"]
    for text in make_edge_case_texts():
        assert backend.count(text, True) == len(backend.encode(text, True))


@pytest.mark.parametrize(
    "rules",
    [
        {},
        {"model_type": "unigram"},
        {"split_by_whitespace": False},
        {"treat_whitespace_as_suffix": True},
        {"add_dummy_prefix": False},
        {"remove_extra_whitespaces": True},
        {"normalization_rule_name": "nmt_nfkc"},
        {"user_defined_symbols": ["of\u2581the"]},
    ],
)
def test_sentencepiece_count_matches_encode_across_trainer_options(rules):
    no_normalization = {
        "normalization_rule_name": "identity",
        "remove_extra_whitespaces": False,
    }
    model = io.BytesIO()
    SentencePieceTrainer.train(
        sentence_iterator=iter(["a b of the b a of the"] * 50),
        model_writer=model,
        vocab_size=30,
        hard_vocab_limit=False,
        minloglevel=2,
        **{"model_type": "bpe", **no_normalization, **rules},
    )
    backend = _SentencePieceBackend(model.getvalue())
    for text in make_edge_case_texts():
        assert backend.count(text, True) == len(backend.encode(text, True))


def test_token_count_cache_is_bounded_and_skips_long_words():
    cache = _TokenCountCache(list)
    assert all(cache[str(n)] == len(str(n)) for n in range(200_000))
    assert cache["x" * 1000] == 1000
    assert len(cache) <= 2**17 and "x" * 1000 not in cache
