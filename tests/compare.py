"""Helpers for comparing Spark results with DuckDB results or hand-written expected rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from alicerce import cross_check


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB on the tables in ``data_dir``, inlining any cross-check dependencies."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(cross_check.inline_dependencies(sql)).to_arrow_table()


def to_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Convert rows to tuples, preserving their order."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_sorted_tuples(rows: DataFrame | pa.Table | list[tuple]) -> list[tuple]:
    """Return rows as tuples in a deterministic order that tolerates floating-point noise."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            repr(value) if not isinstance(value, float) else "" for value in row
        ]
        return non_float_key, [
            float(f"{value:.6e}") for value in row if isinstance(value, float)
        ]

    return sorted(rows if isinstance(rows, list) else to_tuples(rows), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, ignoring order and comparing floats with a 1e-9 tolerance."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    actual_schema, expected_schema = (
        [(f.name, str(f.type)) for f in table.schema] for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(actual, expected)
