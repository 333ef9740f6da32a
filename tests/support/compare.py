"""Helpers for comparing results as multisets of rows."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, selecting only ``columns`` if given."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return sorted(
        zip(
            *(result[name].to_pylist() for name in columns or result.column_names),
            strict=True,
        ),
        key=_row_sort_key,
    )


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key that compares floats last, so rows align despite floating-point rounding differences."""
    non_floats = [
        value for value in row if not isinstance(value, float) and value is not None
    ]
    floats = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return [value is None for value in row], non_floats, floats


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _rows_equal(left: tuple, right: tuple) -> bool:
    return left == right or (
        len(left) == len(right) and all(map(_values_equal, left, right))
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal in any order, tolerating only float error caused by summation order."""
    actual, expected = (
        (
            collect_sorted_rows(rows)
            if isinstance(rows, DataFrame)
            else sorted(map(tuple, rows), key=_row_sort_key)
        )
        for rows in (actual, expected)
    )
    if len(actual) == len(expected) and all(map(_rows_equal, actual, expected)):
        return
    actual_counts = Counter(map(repr, actual))
    expected_counts = Counter(map(repr, expected))
    raise AssertionError(
        f"{len(actual)} rows, expected {len(expected)}\n"
        f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"
    )


def assert_matches_sql(actual_df: DataFrame, tables_dir: str, sql: str) -> None:
    """Assert that the columns, types and rows match the result of running ``sql`` on the tables in ``tables_dir``."""
    actual = actual_df.toArrow()
    expected = connect(tables_dir).sql(sql).to_arrow_table()
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))
