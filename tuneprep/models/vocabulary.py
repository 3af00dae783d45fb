"""Tokenizers built from a user-supplied vocabulary file that is broadcast to the executors."""

import base64
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer

from tuneprep.defaults import EOS_TOKEN
from tuneprep.session import ship_package
from tuneprep.sources import filesystem

MAX_FILE_BYTES = 128 * 2**20

# Pre-tokenization regex for byte-level BPE. Alternatives without a lookahead are grouped so that
# they run as one automaton. Whitespace is matched in bounded chunks. This is equivalent to the
# usual \s+(?!\S), which overflows the regex engine's stack on very long runs.
BYTE_LEVEL_PATTERN = r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|(?>\s{1,256}(?!\S))+|\s+"

# The first space after a word, unless it ends the text. SentencePiece encodes a space as U+2581.
_WORD_BREAK = re.compile(r" (?<=[^ \u2581] )(?!\Z)")
_CROSS_WORD_PATTERN = re.compile(r" |[^\u2581]\u2581")
_WORD_CACHE_SIZE = 2**17
_MAX_CACHED_WORD_LENGTH = 40


class _TiktokenBackend:
    """Byte-level BPE from a ``.tiktoken`` file. Special token IDs follow the highest rank."""

    def __init__(self, content: bytes, special_tokens: tuple[str, ...], pattern: str):
        entries = (line.split() for line in content.splitlines() if line)
        self._ranks = {base64.b64decode(piece): int(rank) for piece, rank in entries}
        self._first_special = max(self._ranks.values()) + 1
        self.special_ids = {
            t: i for i, t in enumerate(special_tokens, self._first_special)
        }
        self.size = self._first_special + len(special_tokens)
        self._encoding = tiktoken.Encoding(
            "vocabulary",
            pat_str=pattern,
            mergeable_ranks=self._ranks,
            special_tokens=self.special_ids,
        )

    def encode(self, text: str, parse_special: bool) -> Sequence[int]:
        allowed = "all" if parse_special else set()
        ids = self._encoding.encode_to_numpy(
            text, allowed_special=allowed, disallowed_special=()
        )
        return ids.view(np.int32)

    def count(self, text: str, parse_special: bool) -> int:
        return len(self.encode(text, parse_special))

    def encode_with_offsets(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        ids = self.encode(text, parse_special=True)
        char_counts, starts_mid_char = self._characters[ids].T
        ends = np.cumsum(char_counts)
        return ids, np.column_stack([ends - char_counts - starts_mid_char, ends])

    def decode(self, ids: np.ndarray, skip_special: bool) -> str:
        filtered_ids = ids[ids < self._first_special] if skip_special else ids
        return self._encoding.decode(filtered_ids.tolist())

    @cached_property
    def _characters(self) -> np.ndarray:
        """Per token ID, the number of UTF-8 lead bytes and whether it starts mid-character."""
        table = np.zeros((self.size, 2), np.int32)
        special_pieces = {token.encode(): i for token, i in self.special_ids.items()}
        for piece, i in [*self._ranks.items(), *special_pieces.items()]:
            is_continuation = [0x80 <= byte < 0xC0 for byte in piece]
            table[i] = is_continuation.count(False), any(is_continuation[:1])
        return table


class _HuggingFaceBackend:
    """A tokenizer loaded from a Hugging Face ``tokenizers`` JSON file."""

    def __init__(self, content: bytes, added_tokens: tuple[str, ...]):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        self._tokenizer.add_special_tokens(list(added_tokens))
        added_by_id = self._tokenizer.get_added_tokens_decoder()
        self.special_ids = {
            token.content: i for i, token in added_by_id.items() if token.special
        }
        self.size = self._tokenizer.get_vocab_size()

    def encode(self, text: str, parse_special: bool) -> Sequence[int]:
        self._tokenizer.encode_special_tokens = not parse_special
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def count(self, text: str, parse_special: bool) -> int:
        return len(self.encode(text, parse_special))

    def encode_with_offsets(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        self._tokenizer.encode_special_tokens = False
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoded.ids, np.int32), np.array(
            encoded.offsets, np.int64
        ).reshape(-1, 2)

    def decode(self, ids: np.ndarray, skip_special: bool) -> str:
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=skip_special)


class _TokenCountCache(dict):
    """A lazily populated, bounded cache of token counts per word. Only short words are cached."""

    def __init__(self, encode: Callable[[str], Sequence[int]]):
        self._encode = encode

    def __missing__(self, word: str) -> int:
        count = len(self._encode(word))
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _WORD_CACHE_SIZE:
                self.clear()
            self[word] = count
        return count


class _SentencePieceBackend:
    """A SentencePiece model. SentencePiece never parses special tokens from input text."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        self.size = self._model.vocab_size()
        control_ids = filter(self._model.is_control, range(self.size))
        self.special_ids = {self._model.id_to_piece(i): i for i in control_ids}
        self._words = (
            _TokenCountCache(self._model.encode)
            if _encodes_words_independently(content)
            else None
        )

    def encode(self, text: str, parse_special: bool) -> Sequence[int]:
        return self._model.encode(text)

    def count(self, text: str, parse_special: bool) -> int:
        """Count tokens, using cached per-word counts when equivalent, as full encoding is slow."""
        if self._words is None:
            return len(self.encode(text, parse_special))
        return sum(map(self._words.__getitem__, _WORD_BREAK.split(text)))

    def encode_with_offsets(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        raise ValueError("offsets need a rank file or a tokenizer.json")

    def decode(self, ids: np.ndarray, skip_special: bool) -> str:
        return self._model.decode(ids.tolist())


def _encodes_words_independently(content: bytes) -> bool:
    """Check whether a SentencePiece model tokenizes each word independently of its context.

    This holds for a BPE model whose only normalization is adding a prefix space and that has no
    piece spanning a word and the following space.
    """
    model = ModelProto.FromString(content)
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    return (
        trainer.model_type == TrainerSpec.BPE
        and not trainer.treat_whitespace_as_suffix
        and normalizer.add_dummy_prefix
        and normalizer.escape_whitespaces
        and not (normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces)
        and any(p.piece == "\u2581" and p.type == p.NORMAL for p in model.pieces)
        and not any(
            p.type == p.UNUSED or _CROSS_WORD_PATTERN.search(p.piece)
            for p in model.pieces
        )
    )


_TokenizerBackend = _TiktokenBackend | _HuggingFaceBackend | _SentencePieceBackend


@lru_cache(maxsize=4)
def _load_backend(
    content: bytes, special_tokens: tuple[str, ...], pattern: str
) -> _TokenizerBackend:
    if content.lstrip().startswith(b"{"):
        return _HuggingFaceBackend(content, special_tokens[1:])
    if content.isascii():
        return _TiktokenBackend(content, special_tokens, pattern)
    return _SentencePieceBackend(content)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer that can be used inside Spark tasks. Create one with :meth:`load`."""

    content: Broadcast
    special_tokens: tuple[str, ...]
    pattern: str

    def __post_init__(self):
        for token in self.special_tokens:
            if token not in self.special_ids:
                kind = "end marker" if token == self.eos_token else "special token"
                raise ValueError(f"the vocabulary has no {kind} {token!r}")

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        eos_token: str = EOS_TOKEN,
        special_tokens: Sequence[str] = (),
        pattern: str = BYTE_LEVEL_PATTERN,
        max_bytes: int = MAX_FILE_BYTES,
    ) -> "Vocabulary":
        """Load a ``tokenizer.json``, a SentencePiece model or a ``.tiktoken`` rank file.

        A rank file, the fastest of the three, contains only the merges. For this format,
        ``pattern`` is the pre-tokenization regex, and ``eos_token`` and ``special_tokens`` are
        assigned IDs after the highest rank, in that order.
        """
        content = filesystem.read_bytes(spark, path, max_bytes)
        ship_package(spark)
        all_special_tokens = tuple(dict.fromkeys([eos_token, *special_tokens]))
        return cls(spark.sparkContext.broadcast(content), all_special_tokens, pattern)

    def with_special_tokens(self, tokens: Iterable[str]) -> "Vocabulary":
        """Return a copy with ``tokens`` registered as special tokens, appending any new ones."""
        return replace(
            self, special_tokens=tuple(dict.fromkeys([*self.special_tokens, *tokens]))
        )

    @property
    def eos_token(self) -> str:
        return self.special_tokens[0]

    @property
    def eos_id(self) -> int:
        return self.special_ids[self.eos_token]

    @property
    def special_ids(self) -> dict[str, int]:
        """Mapping of special tokens to IDs, including those declared in the vocabulary file."""
        return self._file().special_ids

    @property
    def size(self) -> int:
        return self._file().size

    def encode(
        self, texts: Iterable[str], parse_special: bool = True
    ) -> list[Sequence[int]]:
        """Encode each text as token IDs."""
        backend = self._file()
        return [backend.encode(text, parse_special) for text in texts]

    def count(self, texts: Iterable[str], parse_special: bool = True) -> list[int]:
        """Count the tokens in each text, holding only one text's IDs in memory at a time."""
        backend = self._file()
        return [backend.count(text, parse_special) for text in texts]

    def encode_with_offsets(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs and the start and end offsets of the code points each overlaps."""
        return self._file().encode_with_offsets(text)

    def decode(
        self, sequences: Iterable[np.ndarray | None], skip_special: bool = True
    ) -> list[str | None]:
        """Decode each sequence to text, skipping out-of-vocabulary IDs."""
        backend = self._file()

        def drop_invalid_ids(ids: np.ndarray) -> np.ndarray:
            return ids[(ids >= 0) & (ids < backend.size)].astype(np.int64)

        return [
            None if ids is None else backend.decode(drop_invalid_ids(ids), skip_special)
            for ids in sequences
        ]

    def _file(self) -> _TokenizerBackend:
        return _load_backend(self.content.value, self.special_tokens, self.pattern)
