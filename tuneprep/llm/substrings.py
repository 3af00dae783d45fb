"""Corpus-wide substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period whose pairwise differences include every
residue. Any two positions can therefore be shifted onto the cover by the same offset of less than
one period. Two copies of a window thus share a shorter *anchor* that starts on the cover in both,
so only those anchors are hashed across the whole corpus. Each duplicate anchor is then extended
left and right to every window that contains it, and those windows are compared.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneprep.arguments import require_positive
from tuneprep.llm.blocks import Batches, BlockShuffle, estimate_num_buckets
from tuneprep.llm.expressions import SPANS_TYPE, sanitize_text
from tuneprep.llm.tables import deduplicate_by_doc_id
from tuneprep.llm.words import Words, iter_chunked_batches, mix64
from tuneprep.session import ship_package

# Minimal difference covers, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_MIN_ANCHOR_WORDS = 8
_RESULT_SCHEMA = (
    f"doc_id long, text string, n_words long, n_removed long, removed {SPANS_TYPE}"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, text_bytes_per_task: int = 16 * 2**20
) -> DataFrame:
    """Remove repeated passages and return ``(doc_id, text, n_words, n_removed, removed)``.

    A word is removed if it is part of ``window`` consecutive words that also start earlier: in a
    document with a smaller id, or earlier in the same one. Windows are matched against the original
    input. Words are split on ASCII whitespace and compared without normalization, using two 64-bit
    hashes per window. ``removed`` holds the removed word spans; the rest keeps its spacing.

    Null text becomes empty, and text shorter than the window is unchanged. Rows with the same id
    are deduplicated deterministically. Rows with a null id are excluded from matching and passed
    through. Other columns are ignored. Among identical texts, the one with the smallest id is the
    first occurrence. Long texts are processed in full, and empty input returns no rows.
    """
    require_positive(window=window)
    ship_package(docs.sparkSession)
    finder = _DuplicatePassageFinder(
        window, estimate_num_buckets(docs, text_bytes_per_task)
    )
    docs = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    unique_docs = deduplicate_by_doc_id(docs)

    def with_marks(
        shuffled: DataFrame, match_fn: Callable[[Batches], Batches]
    ) -> DataFrame:
        matched = finder.by_document.send(shuffled, match_fn)
        marks = matched.mapInArrow(finder.list_marks, "doc_id long, marks array<int>")
        return unique_docs.join(marks, "doc_id", "left").sortWithinPartitions("doc_id")

    docs_with_anchors = with_marks(
        finder.by_anchor.send(unique_docs, finder.send_anchors), finder.shared_anchors
    )
    windows = finder.by_window.send(docs_with_anchors, finder.send_windows)
    marked_docs = with_marks(windows, finder.later_windows)
    null_id_docs = docs.where(F.isnull("doc_id"))
    return null_id_docs.unionByName(marked_docs, allowMissingColumns=True).mapInArrow(
        finder.cut, _RESULT_SCHEMA
    )


class _DuplicatePassageFinder:
    """Executor-side steps of substring deduplication. Texts must arrive sorted by ``doc_id``.

    Duplicate hashes within a chunk are resolved locally. Only the first occurrence is bucketed by
    hash; the rest are bucketed by document id, so a common passage does not cause skew.
    """

    def __init__(self, window: int, num_buckets: int):
        max_period = max(window - _MIN_ANCHOR_WORDS + 1, 1)
        self.window = window
        self.period = max(
            period for period in DIFFERENCE_COVERS if period <= max_period
        )
        self.by_anchor = BlockShuffle(
            num_buckets, [np.uint32, np.int64, np.int32, bool]
        )
        self.by_window = BlockShuffle(
            num_buckets, [np.uint64, np.int64, np.int32, bool]
        )
        self.by_document = BlockShuffle(num_buckets, [np.int64, np.int32])

    def send_anchors(self, batches: Batches) -> Batches:
        """Hash the anchors. 32 bits are enough, since a collision only adds windows to compare."""
        anchor_length = self.window - self.period + 1
        on_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        for batch in iter_chunked_batches(batches):
            words = Words.of(batch["text"])
            positions = np.arange(words.bounds[-1]) - words.bounds[words.owners]
            max_start = np.where(
                words.counts >= self.window, words.counts - anchor_length, -1
            )
            anchors = np.flatnonzero(
                on_cover[positions % self.period]
                & (positions <= max_start[words.owners])
            )
            hashes = words.hash_windows(anchors, anchor_length)
            hash_index = pd.Index(hashes)
            ids, starts = _locate_words(batch, words, anchors)
            shuffle_keys = np.where(hash_index.duplicated(), mix64(ids), hashes >> 32)
            yield self.by_anchor.pack(
                shuffle_keys, hashes, ids, starts, hash_index.duplicated(keep=False)
            )

    def shared_anchors(self, batches: Batches) -> Batches:
        keys, ids, starts, is_duplicate = self.by_anchor.unpack(batches)
        yield self._to_documents(
            ids, starts, is_duplicate | pd.Index(keys).duplicated(keep=False)
        )

    def send_windows(self, batches: Batches) -> Batches:
        """Hash every window that contains a marked anchor."""
        for batch in iter_chunked_batches(
            b.filter(b["marks"].is_valid()) for b in batches
        ):
            words = Words.of(batch["text"])
            anchors = _get_marked_word_indices(batch, words)
            doc_indices = words.owners[anchors]
            min_starts = np.maximum(
                anchors - self.period + 1, words.bounds[doc_indices]
            )
            max_starts = np.minimum(
                anchors, words.bounds[doc_indices + 1] - self.window
            )
            window_starts = np.flatnonzero(words.covered(min_starts, max_starts + 1))
            keys, bucket_hashes = (
                words.hash_windows(window_starts, self.window, seed) for seed in (0, 1)
            )
            is_repeat = pd.Index(keys).duplicated()
            ids, starts = _locate_words(batch, words, window_starts)
            shuffle_keys = np.where(is_repeat, mix64(ids), bucket_hashes)
            yield self.by_window.pack(shuffle_keys, keys, ids, starts, is_repeat)

    def later_windows(self, batches: Batches) -> Batches:
        keys, ids, starts, is_repeat = self.by_window.unpack(batches)
        min_doc_ids = (
            pd.Series(ids).groupby(keys, sort=False).transform("min").to_numpy()
        )
        yield self._to_documents(ids, starts, is_repeat | (ids > min_doc_ids))

    def list_marks(self, batches: Batches) -> Batches:
        marks = pa.table(self.by_document.unpack(batches), ["doc_id", "start"])
        grouped = marks.group_by("doc_id", use_threads=False).aggregate(
            [("start", "list")]
        )
        yield from pa.table(
            {"doc_id": grouped["doc_id"], "marks": grouped["start_list"]}
        ).to_batches()

    def cut(self, batches: Batches) -> Batches:
        """Remove the marked windows from the texts."""
        for batch in iter_chunked_batches(batches):
            words = Words.of(batch["text"])
            window_starts = _get_marked_word_indices(batch, words)
            is_removed = words.covered(window_starts, window_starts + self.window)
            removed = words.spans(is_removed)
            texts = [
                _remove_word_spans(words, i, spans)
                for i, spans in enumerate(removed.to_pylist())
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "text": pa.array(texts, pa.string()),
                "n_words": words.counts,
                "n_removed": np.diff(
                    np.searchsorted(np.flatnonzero(is_removed), words.bounds)
                ),
                "removed": removed,
            }
            yield pa.record_batch(columns)

    def _to_documents(
        self, ids: np.ndarray, starts: np.ndarray, mask: np.ndarray
    ) -> pa.RecordBatch:
        return self.by_document.pack(mix64(ids[mask]), ids[mask], starts[mask])


def _locate_words(
    batch: pa.RecordBatch, words: Words, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map batch-level word indices to document ids and positions within those documents."""
    doc_indices = words.owners[indices]
    return batch["doc_id"].to_numpy()[doc_indices], (
        indices - words.bounds[doc_indices]
    ).astype(np.int32)


def _get_marked_word_indices(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    counts = batch["marks"].value_lengths().fill_null(0).to_numpy()
    return np.repeat(words.bounds[:-1], counts) + batch["marks"].flatten().to_numpy()


def _remove_word_spans(words: Words, doc_index: int, spans: list[dict]) -> bytes:
    """Return a document's text without the given word spans and their trailing whitespace."""
    starts = words.edges[
        2 * words.bounds[doc_index] : 2 * words.bounds[doc_index + 1] : 2
    ]
    offset = words.text_starts[doc_index]
    end = words.text_starts[doc_index + 1] - 1
    parts = []
    for span in spans:
        parts.append(words.data[offset : starts[span["start"]]])
        offset = starts[span["end"]] if span["end"] < len(starts) else end
    return b"".join([*parts, words.data[offset:end]])
