"""Helpers for comparing query results against reference SQL run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from seatwright.sources.schemas import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, value) for value in row if not isinstance(value, float)
        ],
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def query_rows(sql: str, data_dir: str) -> list[dict]:
    return connect_duckdb(data_dir).sql(sql).to_arrow_table().to_pylist()
