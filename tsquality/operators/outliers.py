"""Outlier detection with Tukey's fences: an outlier lies more than 1.5 IQR below Q1 or above Q3."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tsquality.functions.numbers import TOLERANCE
from tsquality.operators.columns import explode_labelled_rows
from tsquality.operators.groups import Groups
from tsquality.operators.quantiles import column_quantiles, percentile, rank_values

# IQR multiplier for the distance from the quartiles to the fences, and the maximum
# relative rank error for approximate quartiles.
FENCE_FACTOR = 1.5
RANK_ERROR = 0.05


@dataclass(frozen=True)
class Fence:
    """Quartiles and outlier bounds for one column. A column without values has no quartiles and no outliers."""

    value_count: int = 0
    q1: float | None = None
    q3: float | None = None

    @property
    def lower(self) -> float:
        return (
            self.q1 - FENCE_FACTOR * (self.q3 - self.q1)
            if self.value_count
            else -math.inf
        )

    @property
    def upper(self) -> float:
        return (
            self.q3 + FENCE_FACTOR * (self.q3 - self.q1)
            if self.value_count
            else math.inf
        )

    def admits(self, col_name: str) -> Column:
        """Return whether the column's value is within the fences (inclusive), or null for a null value."""
        return F.col(col_name).between(self.lower - TOLERANCE, self.upper + TOLERANCE)


Fences = Mapping[str, Fence]
FenceFinder = Callable[[DataFrame, Sequence[str]], Fences]


def exact_fences(rows: DataFrame, names: Sequence[str]) -> Fences:
    """Compute each column's fences from its exact quartiles over all rows."""
    quartiles = column_quantiles(rows, names, (25, 75))
    return {
        col_name: Fence(stats.value_count, *stats.values)
        for col_name, stats in quartiles.items()
    }


def estimated_fences(
    rows: DataFrame, names: Sequence[str], rank_error: float = RANK_ERROR
) -> Fences:
    """Compute fences in a single pass from approximate quartiles whose ranks are within `rank_error`."""
    # Merging quantile sketches across many partitions loses accuracy, so use more than the caller requested.
    accuracy = math.ceil(10 / rank_error)
    columns = [F.col(col_name).cast("double") for col_name in names]
    aggregates = [
        F.struct(F.count(column), F.percentile_approx(column, [0.25, 0.75], accuracy))
        for column in columns
    ]
    stats = rows.agg(*aggregates).first()
    return {
        col_name: Fence(count, *(quartiles or ()))
        for col_name, (count, quartiles) in zip(names, stats)
    }


def no_fences(rows: DataFrame, names: Sequence[str]) -> Fences:
    """Return no fences, which disables outlier removal."""
    return {}


def remove_outliers(rows: DataFrame, fences: Fences) -> DataFrame:
    """Replace values outside their column's fences with null."""
    return rows.withColumns(
        {
            col_name: F.when(fence.admits(col_name), F.col(col_name))
            for col_name, fence in fences.items()
        }
    )


def with_bounds(quartiles_df: DataFrame) -> DataFrame:
    """Add `lower_bound` and `upper_bound`, computed from the `q1` and `q3` columns."""
    margin_sql = f"{FENCE_FACTOR}D * (q3 - q1)"
    return quartiles_df.selectExpr(
        "*", f"q1 - {margin_sql} AS lower_bound", f"q3 + {margin_sql} AS upper_bound"
    )


def fences_to_df(spark: SparkSession, fences: Fences) -> DataFrame:
    """Return one row per `measure_name` with its value count, quartiles and bounds."""
    rows = {
        col_name: {
            "value_count": F.lit(fence.value_count).cast("long"),
            "q1": F.lit(fence.q1).cast("double"),
            "q3": F.lit(fence.q3).cast("double"),
        }
        for col_name, fence in fences.items()
    }
    return with_bounds(
        spark.range(1, numPartitions=1).select(
            explode_labelled_rows("measure_name", rows)
        )
    )


def with_group_bounds(groups: Groups) -> DataFrame:
    """Apply `rank_values` and add outlier bounds computed from each group's quartiles."""
    return with_bounds(
        rank_values(groups).aggregate({"q1": percentile(25), "q3": percentile(75)}).rows
    )
