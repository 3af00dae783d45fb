"""Shingle (word n-gram) sets and their partitioning for the similarity join.

Each shingle is represented by a 64-bit hash. Hash order defines the global shingle order, so
equal-width hash ranges, called *fragments*, split any corpus evenly. The shingles of one set that
fall in one fragment form a *segment*.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tuneprep.llm.blocks import Batches, BlockShuffle
from tuneprep.llm.tables import text_rank
from tuneprep.llm.words import Words, iter_chunked_batches, extend_hashes, mix64


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    words = Words.of(texts, lower=True)
    window_hashes = words.hash_windows(np.arange(words.bounds[-1] - width + 1), width)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < width:
            sets.append(words.hash_windows(np.arange(start, end)[:1], end - start))
        else:
            hashes = np.sort(window_hashes[start : end - width + 1])
            sets.append(hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])])
    return sets


def compute_fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """Return ``(doc_id, text_rank, size, digest)`` per row. Equal sets share a 128-bit digest."""

    def hash_sets(batches: Batches) -> Batches:
        for batch in iter_chunked_batches(batches):
            sets = build_shingle_sets(batch["text"], width)
            sizes = pa.array(map(len, sets), pa.int64())
            digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
            metadata = batch.drop_columns("text")
            yield metadata.append_column("size", sizes).append_column("digest", digests)

    ranked_docs = docs.select("doc_id", text_rank().alias("text_rank"), "text")
    return ranked_docs.mapInArrow(
        hash_sets, "doc_id long, text_rank long, size long, digest binary"
    )


def segments(docs: DataFrame, width: int, num_fragments: int) -> DataFrame:
    """Split each set at fragment boundaries into ``(doc_id, size, fragment, shingles)`` rows."""
    lower_bounds = np.array(
        [2**64 * i // num_fragments for i in range(num_fragments)], np.uint64
    )

    def split_sets(batches: Batches) -> Batches:
        for batch in iter_chunked_batches(batches):
            sets = build_shingle_sets(batch["text"], width)
            bounds = np.cumsum([0, *map(len, sets)])
            splits = [
                start + np.searchsorted(s, lower_bounds)
                for start, s in zip(bounds[:-1], sets)
            ]
            offsets = np.concatenate([*splits, bounds[-1:]]).astype(np.int32)
            columns = {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), num_fragments),
                "size": np.repeat(np.diff(bounds), num_fragments),
                "fragment": np.tile(
                    np.arange(num_fragments, dtype=np.int32), len(sets)
                ),
                "shingles": pa.ListArray.from_arrays(
                    offsets, np.concatenate(sets).view(np.int64)
                ),
            }
            yield pa.record_batch(columns).filter(np.diff(offsets) > 0)

    schema = "doc_id long, size long, fragment int, shingles array<long>"
    return docs.select("doc_id", "text").mapInArrow(split_sets, schema)


def find_candidate_doc_ids(
    docs: DataFrame, width: int, threshold: Fraction, num_buckets: int
) -> DataFrame:
    """Return the ``doc_id`` of every set that is similar to another, plus a few false positives.

    Similar sets differ in a bounded number of shingles. With more fragments than that bound, they
    are identical in at least one, so only signatures of selected segments are shuffled, not the
    sets. A signature duplicated within a chunk is sent to its bucket once; the remaining
    occurrences are salted.
    """
    by_signature = BlockShuffle(num_buckets, [np.uint64, np.int64, bool])
    by_document = BlockShuffle(num_buckets, [np.int64])

    def send_signatures(batches: Batches) -> Batches:
        for batch in iter_chunked_batches(batches):
            doc_signatures = [
                compute_segment_signatures(s, threshold)
                for s in build_shingle_sets(batch["text"], width)
            ]
            ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, doc_signatures)))
            signatures = np.concatenate(doc_signatures)
            signature_index = pd.Index(signatures)
            shuffle_keys = np.where(
                signature_index.duplicated(), mix64(ids), signatures
            )
            yield by_signature.pack(
                shuffle_keys, signatures, ids, signature_index.duplicated(keep=False)
            )

    def match_signatures(batches: Batches) -> Batches:
        signatures, ids, is_duplicate = by_signature.unpack(batches)
        candidate_ids = np.unique(
            ids[is_duplicate | pd.Index(signatures).duplicated(keep=False)]
        )
        yield by_document.pack(mix64(candidate_ids), candidate_ids)

    def deduplicate_ids(batches: Batches) -> Batches:
        yield pa.record_batch({"doc_id": np.unique(*by_document.unpack(batches))})

    texts = docs.select("doc_id", "text").sortWithinPartitions("doc_id")
    matched = by_document.send(
        by_signature.send(texts, send_signatures), match_signatures
    )
    return matched.mapInArrow(deduplicate_ids, "doc_id long")


def compute_segment_signatures(shingles: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Hash the k + 1 largest segments, where at most k can differ from those of a similar set.

    The fragment count depends on the size of the larger set in a pair, so signatures are also
    computed for every fragment count that a larger similar set could use.
    """
    intersection, union = threshold.as_integer_ratio()

    def num_signatures(size: int) -> int:
        return size * (union - intersection) // intersection + 1

    def fragment_bits(size: int) -> int:
        return (3 * num_signatures(size) // 2).bit_length()

    size = len(shingles)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    signatures = []
    for bits in range(
        fragment_bits(size), fragment_bits(size * union // intersection) + 1
    ):
        sizes = np.bincount((shingles >> (64 - bits)).view(np.int64), minlength=2**bits)
        largest_segments = np.argsort(-sizes, kind="stable")[: num_signatures(size)]
        ends = np.cumsum(sizes)[largest_segments]
        segment_sums = prefix_sums[ends] - prefix_sums[ends - sizes[largest_segments]]
        signatures.append(
            extend_hashes((largest_segments + 2**bits).view(np.uint64), segment_sums)
        )
    return np.concatenate(signatures)
