"""Helpers to compare a DataFrame with a DuckDB result or another DataFrame, ignoring row order."""

from __future__ import annotations

import math

import duckdb
import pyarrow
from pyspark.sql import DataFrame

from tests.datasets import TABLES


def run_sql(statement: str, data_dir: str) -> pyarrow.Table:
    """Run a DuckDB statement over the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: DataFrame | pyarrow.Table) -> None:
    """Assert that columns, types and rows match in any order, with a tolerance for doubles."""
    actual_table = _normalize_table(actual)
    expected_table = _normalize_table(expected)
    assert actual_table.schema == expected_table.schema
    assert actual_table.num_rows == expected_table.num_rows
    for name in actual_table.column_names:
        if actual_table[name].equals(expected_table[name]):
            continue
        pairs = zip(
            actual_table[name].to_pylist(),
            expected_table[name].to_pylist(),
            strict=True,
        )
        for row_index, (actual_value, expected_value) in enumerate(pairs):
            if not _values_match(actual_value, expected_value):
                rows = [
                    table.slice(row_index, 1).to_pylist()
                    for table in (actual_table, expected_table)
                ]
                raise AssertionError(
                    f"{name} differs: found {rows[0]}, expected {rows[1]}"
                )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _normalize_table(data: DataFrame | pyarrow.Table) -> pyarrow.Table:
    """Sort columns by name and rows by value, and cast timestamps to timezone-naive UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    dtypes = {
        name: pyarrow.timestamp("us") if pyarrow.types.is_timestamp(dtype) else dtype
        for name, dtype in sorted(
            zip(table.schema.names, table.schema.types, strict=True)
        )
    }
    table = table.select(list(dtypes)).cast(pyarrow.schema(dtypes))
    sort_columns = sorted(
        dtypes, key=lambda name: pyarrow.types.is_floating(dtypes[name])
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])
