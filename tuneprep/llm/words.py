"""Finding and hashing the words of many texts at once, inside a task."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tuneprep.llm.expressions import WORD_PATTERN

CHUNK_BYTES = 4 * 2**20

_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about ``CHUNK_BYTES``, to bound a task's memory."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    chunk = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
    firsts = np.flatnonzero(np.diff(chunk)) + 1
    return (slice(a, b) for a, b in pairwise([0, *firsts.tolist(), len(texts)]))


def iter_chunked_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of batches that have a column ``text``, in :func:`chunks`."""
    return (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit integers in which every bit depends on all the others."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def extend_hashes(sequences: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The hash of each sequence with one more word."""
    return mix64(sequences * _GOLDEN + words)


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes, sorted, and the place of each given one among them.

    Sorting numbers is several times faster than sorting indices or filling a hash table. So each
    hash lends its lowest bits to its index, and the few that only those bits tell apart are put in
    order afterwards.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    tagged = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    order = (tagged & index_mask).view(np.int64)
    ordered = hashes.take(order)
    if (ordered[1:] < ordered[:-1]).any():
        settled = np.argsort(ordered, kind="stable")
        order, ordered = order[settled], ordered[settled]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = ordered[1:] != ordered[:-1]
    places = np.empty_like(order)
    places[order] = np.cumsum(is_first) - 1
    return ordered.compress(is_first), places


@dataclass(frozen=True)
class Words:
    """The words of several texts, numbered through. Text i has ``bounds[i]:bounds[i + 1]``.

    ``data`` holds the texts with a space before each; text i begins at byte ``text_starts[i]``.
    ``edges`` holds the first byte and the end of every word, in turn.
    """

    data: bytes
    text_starts: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, pattern: str = WORD_PATTERN, lower: bool = False
    ) -> "Words":
        """Split texts by ``pattern``, a run of all but some ASCII characters; A-Z may be folded."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b" ".join([b"", *encoded, b" " * 8])
        data = data.lower() if lower else data
        inside = np.frombuffer(data.translate(_build_word_byte_table(pattern)), bool)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        return cls(data, text_starts, edges, np.searchsorted(edges, text_starts) // 2)

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """64 bits for each word. Short words are hashed together, eight bytes at a time."""
        starts, ends = self.edges[0::2], self.edges[1::2]
        lengths = ends - starts
        eight_bytes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        first = eight_bytes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = extend_hashes(lengths.view(np.uint64), first)
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, _SHORT_WORD_BYTES, 8):
            left = lengths[longer] - done
            piece = (
                eight_bytes[starts[longer] + done]
                & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[longer] = extend_hashes(hashes[longer], piece)
            longer = longer[left > 8]
        for word in longer.tolist():
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[starts[word] : ends[word]]
            )
        return hashes

    def hash_windows(self, firsts: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
        """64 bits for the ``width`` words from each of ``firsts``; seeds give unrelated hashes."""
        multiplier = mix64(np.array([seed + 1]))[0] | np.uint64(1)
        hashes = np.full(len(firsts), width, np.uint64)
        for offset in range(width):
            hashes *= multiplier
            hashes += self.hashes[offset:].take(firsts)
        return mix64(hashes)

    def spelled(self, words: np.ndarray) -> pa.Array:
        """The bytes of the given words."""
        buffers = [None, pa.py_buffer(self.edges), pa.py_buffer(self.data)]
        length = max(len(self.edges) - 1, 0)
        return pa.Array.from_buffers(pa.large_binary(), length, buffers).take(2 * words)

    def covered(self, firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Whether each word lies in one of the ranges ``firsts[i]:ends[i]``."""
        size = self.bounds[-1] + 1
        opened = np.bincount(firsts, minlength=size) - np.bincount(ends, minlength=size)
        return np.cumsum(opened[:-1]) > 0

    def spans(self, marked: np.ndarray) -> pa.ListArray:
        """For each text, the ``start`` and ``end`` of its runs of marked words, counted from 0."""
        words = np.flatnonzero(marked)
        owners = np.searchsorted(self.bounds, words, "right") - 1
        places = (words - self.bounds[owners]).astype(np.int32)
        gaps = np.diff(words + owners, prepend=-2, append=-2) != 1
        first, last = gaps[:-1], gaps[1:]
        runs = pa.StructArray.from_arrays(
            [places[first], places[last] + 1], ["start", "end"]
        )
        offsets = np.searchsorted(owners[first], np.arange(len(self.bounds)))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), runs)


@cache
def _build_word_byte_table(pattern: str) -> bytes:
    return bytes(bool(re.fullmatch(pattern, chr(byte))) for byte in range(256))
