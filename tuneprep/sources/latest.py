"""Merge-on-read Parquet tables: upserts append rows, and reads return the latest row per key."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneprep.sources import filesystem
from tuneprep.sources.tables import read_table_or_empty

_GENERATION_PREFIX = "_generation-"

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class LatestTable:
    """A table deduplicated by ``keys`` on read, keeping the row with the highest ``version``.

    Upserts are append-only, idempotent and order-independent, so an interrupted writer can safely
    retry, even after a partial write. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    version: Sequence[str]

    def read(self) -> DataFrame:
        df = self._rows(self._generation())
        value_cols = df.drop(*self.keys, *self.version).columns
        latest_df = df.groupBy(*self.keys).agg(
            F.max(F.struct(*self.version, *value_cols)).alias("row")
        )
        return latest_df.select(*self.keys, "row.*").select(*df.columns)

    def upsert(self, updates_df: DataFrame) -> None:
        updates_df.write.mode("append").parquet(self._folder(self._generation()))

    def compact(self) -> str:
        """Rewrite the latest rows to a new generation folder and switch to it to speed up reads.

        The old folder is retained for in-flight reads. Its path is logged and returned; the table's
        owner is responsible for deleting it.
        """
        old_generation = self._generation()
        self.read().write.mode("overwrite").parquet(self._folder(old_generation + 1))
        compacted_size = filesystem.get_size_bytes(
            self.spark, self._folder(old_generation + 1)
        )
        filesystem.write_bytes(
            self.spark, self._marker(old_generation + 1), str(compacted_size).encode()
        )
        log.info("%s is no longer needed", self._folder(old_generation))
        return self._folder(old_generation)

    def compact_if_doubled(self, min_bytes: int = 2**24) -> None:
        """Compact if the table exceeds both ``min_bytes`` and twice its last compacted size.

        Call after an upsert. The doubling threshold bounds the amortized cost per appended row.
        """
        generation = self._generation()
        compacted_size = b""
        if generation:
            compacted_size = filesystem.read_bytes(
                self.spark, self._marker(generation), 32
            )
        current_size = filesystem.get_size_bytes(self.spark, self._folder(generation))
        if current_size > max(2 * int(compacted_size or 0), min_bytes):
            self.compact()

    def _generation(self) -> int:
        return max(
            filesystem.list_numeric_suffixes(self.spark, self.path, _GENERATION_PREFIX),
            default=0,
        )

    def _rows(self, generation: int) -> DataFrame:
        return read_table_or_empty(self.spark, self._folder(generation), self.schema)

    def _folder(self, generation: int) -> str:
        return filesystem.join(self.path, f"rows-{generation}")

    def _marker(self, generation: int) -> str:
        return filesystem.join(self.path, f"{_GENERATION_PREFIX}{generation}")
