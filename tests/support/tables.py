"""Helpers for reading and writing the input tables without Spark."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tuneprep.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    fields = pa.schema(
        (n, _ARROW_TYPES[t]) for n, t in (part.split() for part in schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(fields.names, r, strict=True)) for r in rows], fields
    )


def make_df(spark, rows: Sequence[tuple], schema: str):
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(
        make_arrow_table(rows, TABLE_SCHEMAS.get(schema, schema))
    )


def write_parquet_file(path: Path, name: str, rows: Sequence[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, TABLE_SCHEMAS[name]), path)


@dataclass(frozen=True)
class Tables:
    folder: str

    @classmethod
    def write(
        cls, folder: Path, rows_by_table: Mapping[str, Sequence[tuple]]
    ) -> "Tables":
        for name in TABLE_SCHEMAS:
            write_parquet_file(
                folder / f"{name}.parquet", name, rows_by_table.get(name, [])
            )
        return cls(str(folder))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> list[SimpleNamespace]:
        return [
            SimpleNamespace(**row) for row in pq.read_table(self.path(name)).to_pylist()
        ]

    def tuples(self, name: str) -> list[tuple]:
        return [tuple(vars(row).values()) for row in self[name]]

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in TABLE_SCHEMAS:
                connection.read_parquet(self.path(name)).create_view(name)
            return connection.sql(query).to_arrow_table()
