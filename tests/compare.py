"""Compare DataFrames with expected rows or SQL results, ignoring row order and small floating-point differences."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def as_tuples(df: DataFrame) -> list[tuple]:
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | list, expected: DataFrame | list, tolerance: float = 1e-9
) -> None:
    actual, expected = (
        sorted(as_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = _run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df, rows)


def sql_rows(sql: str, data_dir: str) -> list[dict]:
    columns, rows = _run_sql(sql, data_dir)
    return [dict(zip(columns, row)) for row in rows]


def _run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            )
            conn.execute(
                f"create view {table_path.stem} as from read_parquet('{file_pattern}')"
            )
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return (
        exact_values,
        [value for value in row if isinstance(value, float)],
        [repr(value) for value in row],
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=10 * tolerance)
    return type(actual) is type(expected) and actual == expected
