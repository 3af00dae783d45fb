"""Detect benchmark contamination in training documents by n-gram overlap."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tuneprep.arguments import require_non_negative, require_positive
from tuneprep.llm.expressions import (
    SPANS_TYPE,
    merge_spans,
    sanitize_text,
    with_struct_fields,
)
from tuneprep.llm.tables import store
from tuneprep.llm.words import Words, iter_chunk_slices
from tuneprep.llm.wu_manber import PhraseMatcher
from tuneprep.session import ship_package

# Match digits, letters and non-ASCII characters, so punctuation and whitespace cannot hide a hit.
BARE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_MATCHES_SCHEMA = f"n_words long, hits {SPANS_TYPE}, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    block_chars: int = 4 * 2**20,
) -> DataFrame:
    """Add ``n_words``, ``hits``, ``item_ids``, ``n_hit`` and ``contaminated`` to every row.

    Searches for every ``window``-word n-gram of each item in ``benchmark (item_id, text)``. Shorter
    items must match in full. ASCII case and punctuation are ignored. ``hits`` holds the matched
    word spans and ``item_ids`` the distinct ids of the matched items, as sorted strings. A document
    is contaminated if it has hits covering at least ``min_hit_percent`` of its words.

    Documents are not shuffled. Items are broadcast in blocks that are flushed once they reach
    ``block_chars`` characters, and each block requires one pass over the documents.

    Null and empty texts have no words, in either input. An item with a null id produces hits but
    is not listed. Duplicate rows get the same result, and existing output columns are overwritten.
    Texts are never truncated. Empty input produces no rows, and an empty benchmark produces no
    hits.
    """
    require_positive(window=window, block_chars=block_chars)
    require_non_negative(min_hit_percent=min_hit_percent)
    ship_package(docs.sparkSession)

    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, block_chars)):
        matches = _find_benchmark_matches(docs, _BenchmarkIndex(items, window))
        if block_index:
            docs = store(docs, "searched")
            matches = F.transform(F.array(matches), _merge_previous_matches)[0]
        docs = with_struct_fields(docs, matches)

    n_hit = F.aggregate(
        "hits", F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
    )
    return docs.withColumn("n_hit", n_hit).withColumn("contaminated", is_contaminated)


class _BenchmarkIndex:
    """Inverted index from distinct n-grams to benchmark items, with a matcher per n-gram length."""

    def __init__(self, items: list[Row], window: int):
        self._ids = pa.array([item.item_id for item in items], pa.string())
        words = Words.of(
            pa.array([item.text for item in items], pa.string()),
            BARE_WORD_PATTERN,
            True,
        )
        positions = np.arange(words.bounds[-1])
        word_ids = words.spelled(positions).dictionary_encode().indices.to_numpy()
        lengths = np.minimum(words.counts, window)[words.owners]
        in_bounds = positions + lengths <= words.bounds[words.owners + 1]

        self._tables = []
        for length in np.unique(lengths).tolist():
            starts = np.flatnonzero(in_bounds & (lengths == length))
            windows = np.lib.stride_tricks.sliding_window_view(word_ids, length)[starts]
            ngrams = windows.view(f"V{windows[0].nbytes}").ravel()
            order = np.argsort(ngrams)
            run_starts = np.flatnonzero(
                np.append(True, ngrams[order[1:]] != ngrams[order[:-1]])
            )
            offsets = np.append(run_starts, len(order)).astype(np.int32)
            postings = pa.ListArray.from_arrays(offsets, words.owners[starts[order]])
            self._tables.append(
                (PhraseMatcher(words, starts[order[run_starts]], length), postings)
            )

    def search(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts, BARE_WORD_PATTERN, lower=True)
        hit_mask = np.zeros(words.bounds[-1], bool)
        item_ids = [set() for _ in range(len(texts))]
        for matcher, postings in self._tables:
            positions, ngram_ids = matcher.search(words)
            for offset in range(matcher.length):
                hit_mask[positions + offset] = True
            order = np.argsort(positions)
            bounds = np.searchsorted(positions[order], words.bounds)
            for doc_idx in np.flatnonzero(np.diff(bounds)).tolist():
                doc_ngram_ids = np.unique(
                    ngram_ids[order[bounds[doc_idx] : bounds[doc_idx + 1]]]
                )
                item_indices = postings.take(doc_ngram_ids).flatten().unique()
                item_ids[doc_idx].update(
                    self._ids.take(item_indices).drop_null().to_pylist()
                )
        sorted_item_ids = pa.array(map(sorted, item_ids), pa.list_(pa.string()))
        fields = [pa.array(words.counts), words.spans(hit_mask), sorted_item_ids]
        return pa.StructArray.from_arrays(fields, ["n_words", "hits", "item_ids"])


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[Row]]:
    """Yield deduplicated benchmark items in blocks. An empty benchmark yields one empty block."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    block, n_chars = [], 0
    for item in items.distinct().toLocalIterator():
        if n_chars >= block_chars:
            yield block
            block, n_chars = [], 0
        block.append(item)
        n_chars += len(item.text) + len(item.item_id or "")
    yield block


def _find_benchmark_matches(docs: DataFrame, index: _BenchmarkIndex) -> Column:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf(_MATCHES_SCHEMA)
    def search_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_index.value.search(texts[rows])
                for rows in iter_chunk_slices(texts)
            ]
        )

    return search_batch(F.col("text").cast("string"))


def _merge_previous_matches(found: Column) -> Column:
    hits = merge_spans(F.concat("hits", found["hits"]))
    item_ids = F.sort_array(F.array_union("item_ids", found["item_ids"]))
    return found.withField("hits", hits).withField("item_ids", item_ids)
