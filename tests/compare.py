"""Helpers for comparing results, ignoring row order, time zones and floating-point error."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def _to_hashable(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return [non_floats, [value for value in row if isinstance(value, float)]]

    return sorted((tuple(map(_to_hashable, row)) for row in rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps converted to naive UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each unique key to its column value, or to a tuple if several columns are given."""
    rows = collect_sorted_rows(df, key, *columns)
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} repeats"
    return values_by_key


def _strict_equals(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_rows_equal(df: DataFrame, expected: Iterable[Iterable]) -> None:
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_strict_equals, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    columns, rows = run_sql(query, data_dir)
    assert df.columns == columns
    assert_rows_equal(df, rows)
