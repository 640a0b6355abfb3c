"""Helpers for running SQL over Parquet tables and comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from seatgauge.sources.schemas import INPUT_SCHEMAS


def run_sql(data_dir, query):
    """Run a DuckDB query over the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(query).to_arrow_table()


def _normalize_value(value):
    """Convert nested values to tuples and replace NaN with a sentinel that compares equal to itself."""
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return tuple(_normalize_value(item) for item in value)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return "(" + ",".join(_sort_key(item) for item in value) + ")"
    return (
        f"{round(value, 7) + 0.0}"
        if isinstance(value, float)
        else f"{value!s}:{value is None}"
    )


def _is_close(left, right):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return left == right or (
            len(left) == len(right) and all(map(_is_close, left, right))
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or Arrow tables have the same columns and rows, ignoring row order."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual_rows, expected_rows = (
        sorted(map(_normalize_value, table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert _is_close(left, right), f"found {left}, expected {right}"
