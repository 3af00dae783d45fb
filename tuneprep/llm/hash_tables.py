"""Sums aggregated by 64-bit key, stored as sorted hash arrays that workers memory-map.

A table has one file, or *shard*, per key range. The 16 key bits after the shard prefix index a slot
directory, so only the next 32 bits are stored. With a million keys per shard, lookups of missing
keys have a false positive rate of about four in a billion. Value rows have low cardinality, so they
are dictionary-encoded and each key stores only a row index.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneprep.llm.blocks import Batches, BlockShuffle, get_bucket_slices
from tuneprep.llm.tables import eager_shuffle_cleanup
from tuneprep.llm.words import iter_chunked_batches, distinct_hashes
from tuneprep.sources import filesystem

_NUM_SLOTS = 2**16
_DECIMALS = 6

Entries = tuple[np.ndarray, Sequence[np.ndarray]]


class _Shard(NamedTuple):
    directory: np.ndarray
    remainders: np.ndarray
    row_numbers: np.ndarray
    rows: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> "_Shard":
        """Build a shard from sorted, unique keys and one row of values per key."""
        row_type = pa.binary(values[0].nbytes)
        encoded = pa.Array.from_buffers(
            row_type, len(keys), [None, pa.py_buffer(values)]
        )
        encoded = encoded.dictionary_encode()
        return cls(
            np.searchsorted(
                keys >> 48, np.arange(_NUM_SLOTS + 1, dtype=np.uint64)
            ).astype(np.int32),
            (keys >> 16).astype(np.uint32),
            encoded.indices.to_numpy().astype(
                np.min_scalar_type(len(encoded.dictionary))
            ),
            np.frombuffer(b"".join(encoded.dictionary.to_pylist()), np.float64),
        )

    @classmethod
    def map_file(cls, path: Path) -> "_Shard":
        with pa.memory_map(str(path)) as file:
            batch = pa.ipc.open_stream(file).read_next_batch()
        return cls(*(column.values.to_numpy() for column in batch.columns))

    def to_bytes(self) -> bytes:
        columns = [pa.ListArray.from_arrays([0, len(array)], array) for array in self]
        batch = pa.record_batch(columns, list(self._fields))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    def lookup(self, keys: np.ndarray, width: int) -> np.ndarray:
        """Look up keys with a vectorized binary search within each key's directory slot."""
        slots = (keys >> 48).view(np.int64)
        targets = (keys >> 16).astype(np.uint32)
        start = self.directory.take(slots)
        end = self.directory[1:].take(slots)
        pos = start.astype(np.int64)
        last = end.astype(np.int64) - 1
        for bit in reversed(range(int((last - pos).max(initial=0)).bit_length())):
            probe = np.minimum(pos + 2**bit, last)
            pos += (probe - pos) * (self.remainders.take(probe, mode="clip") <= targets)
        found = (start < end) & (self.remainders.take(pos, mode="clip") == targets)
        rows = self.rows.reshape(-1, width).take(
            self.row_numbers.take(pos, mode="clip"), axis=0
        )
        rows[~found] = 0
        return rows


@dataclass(frozen=True)
class HashTable:
    """A persisted lookup table for use inside Spark tasks. Create one with :func:`sum_by_key`."""

    uri: str
    shard_bits: int
    width: int

    @classmethod
    def open(
        cls, spark: SparkSession, table_dir: str, shard_bits: int, width: int
    ) -> "HashTable":
        """Open an existing table and make it available to the executors."""
        uri = filesystem.to_uri(spark, table_dir)
        if urlparse(uri).scheme != "file":
            spark.sparkContext.addFile(uri, recursive=True)
        return cls(uri, shard_bits, width)

    @property
    def name(self) -> str:
        """The table's directory name. It is unique because executors store copies under it."""
        return self.uri.rpartition("/")[2]

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the sums for the given keys as one array per column, with 0 for missing keys.

        Keys are deduplicated and sorted first, so each memory-mapped file is read sequentially.
        """
        shards = _memory_map_shards(self.uri)
        unique_keys, inverse = distinct_hashes(keys)
        values = np.zeros((len(unique_keys), self.width))
        for shard_id, rows in get_bucket_slices(
            _get_shard_ids(unique_keys, self.shard_bits)
        ).items():
            if shard_id in shards:
                values[rows] = shards[shard_id].lookup(
                    unique_keys[rows] << self.shard_bits, self.width
                )
        return values.take(inverse, axis=0).T

    def value_counts(self, spark: SparkSession, names: Sequence[str]) -> DataFrame:
        """Count the keys for each distinct value row in each shard.

        Returns the leading value columns, named by ``names``, and the count as ``keys``.
        """

        def count_keys(batches: Batches) -> Batches:
            shards = _memory_map_shards(self.uri)
            shard_ids = (
                shard_id for batch in batches for shard_id in batch["id"].to_pylist()
            )
            for shard in (
                shards[shard_id] for shard_id in shard_ids if shard_id in shards
            ):
                columns = dict(
                    zip(names, shard.rows.reshape(-1, self.width).T, strict=False)
                )
                yield pa.record_batch(
                    {**columns, "keys": np.bincount(shard.row_numbers)}
                )

        schema = ", ".join([*(f"{name} double" for name in names), "keys long"])
        return spark.range(2**self.shard_bits).mapInArrow(count_keys, schema)


def sum_by_key(
    docs: DataFrame,
    extract_entries: Callable[[pa.Array], Entries],
    types: Sequence[DTypeLike],
    min_shards: int,
    parent_dir: str,
) -> HashTable:
    """Sum by key the value columns that ``extract_entries`` returns for each chunk of texts.

    Keys must be hashes. Each chunk is pre-aggregated map-side, the partial sums are shuffled as
    ``types``, and each shard's task merges them batch by batch, so hot keys need no extra memory.
    Sums are rounded to six decimals. The table is written to a new directory under ``parent_dir``.
    """
    spark = docs.sparkSession
    shard_bits = max((min_shards - 1).bit_length(), 1)
    shuffle = BlockShuffle(2**shard_bits, [np.uint64, *types])

    def pre_aggregate(batches: Batches) -> Batches:
        for batch in iter_chunked_batches(batches):
            keys, sums = _aggregate_entries(*extract_entries(batch["text"]))
            yield shuffle.pack(_get_shard_ids(keys, shard_bits), keys, *sums)

    def build_shard(batches: Batches) -> Batches:
        keys, *sums = shuffle.unpack([])
        for batch in batches:
            batch_columns = shuffle.unpack([batch])
            keys, *sums = map(
                np.concatenate, zip([keys, *sums], batch_columns, strict=True)
            )
            keys, sums = _aggregate_entries(keys, sums)
        if len(keys):
            shard = _Shard.build(
                keys << shard_bits, np.column_stack(sums).round(_DECIMALS)
            )
            shard_id = TaskContext.get().partitionId()
            yield pa.record_batch({"shard": [shard_id], "content": [shard.to_bytes()]})

    shuffled = shuffle.send(docs.select("text"), pre_aggregate)
    shards = shuffled.mapInArrow(build_shard, "shard long, content binary")
    table_dir = filesystem.join(parent_dir, f"hashes-{uuid.uuid4().hex}")
    # The text writer preserves raw bytes on any file system and commits each shard exactly
    # once, even if its task is retried.
    writer = shards.withColumn(
        "content", F.col("content").cast("string")
    ).write.partitionBy("shard")
    with eager_shuffle_cleanup(spark):
        writer.text(table_dir, compression="none")
    return HashTable.open(spark, table_dir, shard_bits, len(types))


def _aggregate_entries(keys: np.ndarray, columns: Sequence[np.ndarray]) -> Entries:
    """Return the sorted unique keys and the per-key sums of each column."""
    unique_keys, inverse = distinct_hashes(keys)
    return unique_keys, [
        np.bincount(inverse, column, len(unique_keys)) for column in columns
    ]


def _get_shard_ids(keys: np.ndarray, shard_bits: int) -> np.ndarray:
    return keys >> (64 - shard_bits)


@lru_cache(maxsize=8)
def _memory_map_shards(uri: str) -> dict[int, _Shard]:
    """Memory-map shards in place for ``file`` URIs, else from the executor's SparkFiles copy."""
    parsed_uri = urlparse(uri)
    table_dir = Path(unquote(parsed_uri.path))
    if parsed_uri.scheme != "file":
        table_dir = Path(SparkFiles.get(table_dir.name))
    if not table_dir.is_dir():
        raise FileNotFoundError(f"{table_dir} cannot be reached from this executor")
    files = table_dir.glob("shard=*/part-*")
    return {
        int(f.parent.name.removeprefix("shard=")): _Shard.map_file(f) for f in files
    }
