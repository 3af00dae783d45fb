"""Block-based shuffle for small per-word records, avoiding the overhead of one Spark row each.

Each map task groups its records by destination bucket and emits one compressed block per bucket.
Spark shuffles the blocks, and each bucket is unpacked by a separate task.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneprep.arguments import require_positive

Batches = Iterator[pa.RecordBatch]


def estimate_num_buckets(docs: DataFrame, text_bytes_per_task: int) -> int:
    """Return a bucket count that bounds the text size per task, with at least one per core."""
    require_positive(text_bytes_per_task=text_bytes_per_task)
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(total_bytes / text_bytes_per_task), parallelism)


def get_bucket_slices(sorted_ids: np.ndarray) -> dict[int, slice]:
    """Map each bucket id to its slice of a sorted array of bucket ids."""
    starts = np.flatnonzero(np.diff(sorted_ids.astype(np.int32), prepend=-1))
    slices = (slice(a, b) for a, b in pairwise([*starts.tolist(), len(sorted_ids)]))
    return dict(zip(sorted_ids[starts].tolist(), slices, strict=True))


def group_by_bucket(bucket_ids: np.ndarray) -> tuple[np.ndarray, dict[int, slice]]:
    """Return the indices that sort records by bucket, and each bucket's slice of those indices."""
    downcast_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
    order = np.argsort(downcast_ids, kind="stable")
    return order, get_bucket_slices(downcast_ids[order])


@dataclass(frozen=True)
class BlockShuffle:
    """Shuffles records with the given column ``types`` into ``buckets`` partitions.

    With very many buckets, each block would hold only a few records. Above ``fan_out`` buckets,
    records are therefore first sent to a bucket range and regrouped there, as in a radix sort.
    Map tasks are spread over the partitions of a range so that it does not become a hot key.
    """

    buckets: int
    types: Sequence[DTypeLike]
    fan_out: int = 8192

    def pack(self, keys: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack records into blocks. A record's bucket is its key modulo the number of buckets."""
        arrays = [
            np.asarray(c, dtype) for c, dtype in zip(columns, self.types, strict=True)
        ]
        return self._pack(self._range_widths()[0], keys % self.buckets, *arrays)

    def send(self, df: DataFrame, pack_fn: Callable[[Batches], Batches]) -> DataFrame:
        """Pack rows with ``pack_fn`` and shuffle the blocks so that partition i holds bucket i."""
        regroup_stages = [
            partial(self._regroup, width) for width in self._range_widths()[1:]
        ]
        for stage in [pack_fn, *regroup_stages]:
            blocks = df.mapInArrow(stage, "bucket int, block binary")
            df = blocks.repartitionById(self.buckets, "bucket")
        return df

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
        """Unpack the batches into one array per column. Record order is not guaranteed."""
        return _unpack_blocks(batches, self.types)

    def _range_widths(self) -> list[int]:
        n_stages = max(math.ceil(math.log2(self.buckets) / math.log2(self.fan_out)), 1)
        radix = math.ceil(self.buckets ** (1 / n_stages))
        return [radix**stage for stage in reversed(range(n_stages))]

    def _regroup(self, width: int, batches: Batches) -> Batches:
        for batch in batches:
            yield self._pack(width, *_unpack_blocks([batch], [np.uint32, *self.types]))

    def _pack(
        self, width: int, bucket_ids: np.ndarray, *columns: np.ndarray
    ) -> pa.RecordBatch:
        order, slices = group_by_bucket(bucket_ids // width)
        partition_ids = np.array(list(slices), np.int32) * width
        if width > 1:
            columns = (bucket_ids.astype(np.uint32), *columns)
            source_partition = TaskContext.get().partitionId()
            partition_ids += source_partition % np.minimum(
                width, self.buckets - partition_ids
            )
        sorted_columns = [column[order] for column in columns]
        compress = zstandard.ZstdCompressor(level=1).compress
        blocks = [
            compress(b"".join(col[rows] for col in sorted_columns))
            for rows in slices.values()
        ]
        return pa.record_batch(
            {"bucket": partition_ids, "block": pa.array(blocks, pa.binary())}
        )


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch], types: Sequence[DTypeLike]
) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    *offsets, record_size = np.cumsum(
        [0, *(np.dtype(dtype).itemsize for dtype in types)]
    ).tolist()
    buffers = [
        decompress(block) for batch in batches for block in batch["block"].to_pylist()
    ]
    buffers_with_counts = [
        (buffer, len(buffer) // record_size) for buffer in buffers or [b""]
    ]
    return [
        np.concatenate(
            [
                np.frombuffer(buffer, dtype, n, offset * n)
                for buffer, n in buffers_with_counts
            ]
        )
        for dtype, offset in zip(types, offsets, strict=True)
    ]
