"""Profiling of null and non-finite values, and row count reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsquality.functions.numbers import finite_or_null


def profile_nulls(df: DataFrame) -> DataFrame:
    """Count all cells, nulls, and NaN or infinite values, returning one row per column plus a 'total' row."""
    col_names = df.columns
    valid_counts = [
        F.count(finite_or_null(name) if dtype in ("float", "double") else name)
        for name, dtype in df.dtypes
    ]
    counts_df = df.agg(
        F.expr(f"array_repeat(count(*), {len(col_names)}) AS cells"),
        F.array(*map(F.count, col_names)).alias("present"),
        F.array(*valid_counts).alias("usable"),
    )
    with_totals_df = counts_df.select(
        F.lit([*col_names, "total"]).alias("column_name"),
        *(
            F.expr(
                f"array_append({name}, aggregate({name}, 0L, (a, b) -> a + b)) AS {name}"
            )
            for name in counts_df.columns
        ),
    )
    return with_totals_df.select(
        F.inline(F.arrays_zip(*with_totals_df.columns))
    ).selectExpr(
        "column_name",
        "cells AS cell_count",
        "cells - present AS null_count",
        "present - usable AS non_finite_count",
    )


def count_nulls(df: DataFrame) -> int:
    """Return the total number of nulls across all columns."""
    row_count, *non_null_counts = df.agg(
        F.count("*"), *map(F.count, df.columns)
    ).first()
    return row_count * len(non_null_counts) - sum(non_null_counts)


def require_row_counts_match(row_count: int, **output_counts: int) -> None:
    """Raise `RuntimeError` unless the output row counts sum to the input `row_count`."""
    if sum(output_counts.values()) != row_count:
        raise RuntimeError(
            f"{row_count} rows came in, but these went out: {output_counts}"
        )
