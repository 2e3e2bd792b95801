"""Helpers for comparing Spark results with expected rows or DuckDB results, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

Result = DataFrame | pa.Table


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def to_arrow_table(result: Result) -> pa.Table:
    """Convert to an Arrow table with naive UTC timestamps, regardless of the session or host time zone."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def to_pandas_df(result: Result) -> pd.DataFrame:
    return to_arrow_table(result).to_pandas()


def collect_sorted_rows(result: Result) -> list[tuple]:
    """Collect rows as tuples, sorted by non-floating-point columns first, with nulls last."""
    table = to_arrow_table(result)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_column(df: DataFrame, column: str) -> list:
    """Collect one column of a turbine series, ordered by turbine id and timestamp."""
    return [
        row[-1]
        for row in collect_sorted_rows(
            df.selectExpr("turbine_id", "ts", f"{column} AS wanted")
        )
    ]


def assert_results_equal(actual: Result, expected: Result) -> None:
    actual = to_arrow_table(actual)
    expected = to_arrow_table(expected)
    assert actual.schema == expected.schema
    assert_rows_equal(actual, collect_sorted_rows(expected))


def assert_rows_equal(actual: Result, expected: list[tuple]) -> None:
    """Assert that rows match within floating-point tolerance. `expected` must be in `collect_sorted_rows` order."""
    actual_rows = collect_sorted_rows(actual)
    assert len(actual_rows) == len(expected)
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected)
        if not _rows_equal(left, right)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, among them {mismatches[:3]}"


def _rows_equal(left: tuple, right: tuple) -> bool:
    return left == right or (
        len(left) == len(right) and all(map(_values_equal, left, right))
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
