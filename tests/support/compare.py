"""Helpers for comparing results as multisets of rows."""

import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame


def to_tuples(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected) -> None:
    """Assert rows match in any order, counting duplicates. Floats use a 1e-9 relative tolerance."""
    actual, expected = (
        sorted(to_tuples(rows), key=_non_float_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
