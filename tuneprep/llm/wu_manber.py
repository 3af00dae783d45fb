"""Wu-Manber multi-pattern search for equal-length phrases, with words as the alphabet.

The last few words of the search window, a *block*, index a shift table that gives how far the
window can safely advance. A phrase can end only where the shift is 0. At those positions, the
suffix hash selects a bucket of phrases, the prefix hash filters it, and the remaining candidates
are verified against the text word by word.
"""

import numpy as np
import pyarrow.compute as pc

from tuneprep.llm.words import Words

_LANE_WORDS = 128
_SLOTS_PER_PHRASE = 16


class PhraseMatcher:
    """Matches the ``length``-word phrases that begin at the indices ``starts`` in ``source``."""

    def __init__(self, source: Words, starts: np.ndarray, length: int):
        self.length = length
        self._source, self._firsts = source, starts
        self._block = min(3, (length + 1) // 2)
        self._slot_bits = max((_SLOTS_PER_PHRASE * len(starts)).bit_length(), 12)

        suffix_offset = length - self._block
        self._shifts = np.full(
            2**self._slot_bits, suffix_offset + 1, np.min_scalar_type(length)
        )
        for offset in range(suffix_offset + 1):
            self._shifts[self._slots(source, starts + offset)] = suffix_offset - offset

        keys = self._bucket_keys(source, starts)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and phrase id of each match. Matches never span texts."""
        starts = self._possible_places(words)
        keys = self._bucket_keys(words, starts)
        cursors, ends = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        matches = [np.empty((2, 0), np.int64)]
        while (active := cursors < ends).any():
            starts = starts[active]
            cursors = cursors[active]
            ends = ends[active]
            matches.append(self._confirm(words, starts, self._by_key[cursors]))
            cursors = cursors + 1
        starts, phrase_ids = np.concatenate(matches, axis=1)
        return starts, phrase_ids

    def _possible_places(self, words: Words) -> np.ndarray:
        """Find candidate match positions with a vectorized scan, one window per lane of words."""
        limit = words.bounds[-1] - self.length + 1
        cursors = np.arange(0, limit, _LANE_WORDS)
        ends = np.minimum(cursors + _LANE_WORDS, limit)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._slots(words, cursors + self.length - self._block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]
        starts = np.concatenate(candidates)
        text_ends = words.bounds[np.searchsorted(words.bounds, starts, "right")]
        return starts[starts + self.length <= text_ends]

    def _confirm(
        self, words: Words, starts: np.ndarray, phrase_ids: np.ndarray
    ) -> np.ndarray:
        for offset in range(self.length):
            expected = self._source.spelled(self._firsts[phrase_ids] + offset)
            mask = pc.equal(words.spelled(starts + offset), expected).to_numpy(
                zero_copy_only=False
            )
            starts = starts[mask]
            phrase_ids = phrase_ids[mask]
        return np.stack([starts, phrase_ids])

    def _slots(self, words: Words, block_starts: np.ndarray) -> np.ndarray:
        return words.hash_windows(block_starts, self._block) >> (64 - self._slot_bits)

    def _bucket_keys(self, words: Words, starts: np.ndarray) -> np.ndarray:
        suffix_slots = self._slots(words, starts + self.length - self._block)
        return (suffix_slots << 32) | (words.hash_windows(starts, self._block) >> 32)
