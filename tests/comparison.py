"""Assertions that compare tables, ignoring row order and floating-point rounding error."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from stallwatch.sources.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz", "INTEGER": "int"}


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    for table in TABLE_SCHEMAS:
        duckdb.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(table)
    return duckdb.sql(sql)


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the result of ``sql``."""
    expected = run_sql(data_dir, sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(actual.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates, with 1e-9 float tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_order) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = all(
            _values_equal(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def _order(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        repr(round(value, 6) + 0) for value in row if isinstance(value, float)
    ]


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
