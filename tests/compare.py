"""Compare Spark results with expected rows and with the SQL definitions."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reachbook.catalog import inline_shared_views


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sorted(_to_tuples(df.select(*columns or "*").toArrow()), key=_sort_key)


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        (
            collect_sorted_rows(rows)
            if isinstance(rows, DataFrame)
            else sorted(rows, key=_sort_key)
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        is_equal = left == right or (
            len(left) == len(right) and all(map(_is_close, left, right))
        )
        assert (
            is_equal
        ), f"got {left}, expected {right}; {len(actual_rows)} rows against {len(expected_rows)}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def evaluate_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query with DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def query(sql: str, data_dir: str) -> list[tuple]:
    """Return the rows of a SQL query, which may reference the SQL definitions' shared views."""
    return _to_tuples(evaluate_sql(inline_shared_views(sql), data_dir))


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that a result has the same column names, types and rows as a SQL query's output."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = evaluate_sql(sql, data_dir)
    assert actual.column_names == expected.column_names, actual.column_names
    for field, expected_field in zip(actual.schema, expected.schema):
        assert (
            field.type.id == expected_field.type.id
        ), f"{field.name} is {field.type}, expected {expected_field.type}"
    assert_rows(_to_tuples(actual), _to_tuples(expected))
