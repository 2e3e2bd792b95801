"""Cleaning pipeline: align readings to the time grid, remove outliers and interpolate missing values."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsquality.functions.names import as_aliased_columns
from tsquality.functions.time import DAY, to_micros, step_number
from tsquality.operators.anomalies import AnomalyRule, flag_daily_anomalies
from tsquality.operators.columns import nullify_non_finite
from tsquality.operators.fill import interpolate
from tsquality.operators.grid import filter_on_grid, add_missing_steps
from tsquality.operators.groups import Groups
from tsquality.operators.keys import (
    MERGE_AVG,
    MergeStrategy,
    group_by_series_day,
    group_by_series,
)
from tsquality.operators.outliers import (
    Fence,
    FenceFinder,
    Fences,
    exact_fences,
    remove_outliers,
)
from tsquality.series import SeriesSpec
from tsquality.workspace import materialize_with

ORIGINS = ("observed", "outlier", "missing_value", "missing_row")


def clean_series(
    df: DataFrame,
    spec: SeriesSpec,
    merge: MergeStrategy | None = MERGE_AVG,
    find_fences: FenceFinder = exact_fences,
    max_series_rows: int | None = None,
) -> CleanedSeries:
    """Align readings to the grid and compute outlier fences over the on-grid readings of all series.

    Rows with a null key or timestamp are dropped; NaN and infinities are treated as null. `merge` resolves
    duplicate keys; pass None if keys are unique. `max_series_rows` is a known upper bound on rows per series.
    """
    series = group_by_series(
        nullify_non_finite(df, spec.values), spec, merge, max_series_rows
    )
    on_grid_df, metrics = materialize_with(
        filter_on_grid(series, spec), longest="coalesce(max(_step_count), 0)"
    )
    return CleanedSeries(
        spec, on_grid_df, find_fences(on_grid_df, spec.values), metrics["longest"]
    )


@dataclass(frozen=True)
class CleanedSeries:
    """Cleaning result, derived lazily from the on-grid readings (`on_steps`) and their outlier `fences`.

    `longest` is an upper bound on the number of steps per series.
    """

    spec: SeriesSpec
    on_steps: DataFrame
    fences: Fences
    longest: int

    @cached_property
    def grid(self) -> DataFrame:
        """One row per series and step, with the uncleaned values and an `_observed` flag."""
        return add_missing_steps(
            self.on_steps,
            self.spec,
            "_observed",
            self.longest * to_micros(self.spec.step),
        )

    @cached_property
    def rows(self) -> DataFrame:
        """One row per series and step, with the cleaned values and no extra columns."""
        return self.clean(self.grid.drop("_observed"))

    def with_origins(self) -> DataFrame:
        """Return `rows` with a `<value>_origin` column recording each value's status before interpolation."""
        # Encode origins as indexes into `ORIGINS` to keep rows narrow during interpolation.
        origin_codes = {
            f"{name}_origin": F.when(
                self.fence(name).admits(name), ORIGINS.index("observed")
            )
            .when(F.isnotnull(name), ORIGINS.index("outlier"))
            .when(F.col("_observed"), ORIGINS.index("missing_value"))
            .otherwise(ORIGINS.index("missing_row"))
            for name in self.spec.values
        }
        self.spec.require_free(*origin_codes)
        filled_df = self.clean(self.grid.withColumns(origin_codes).drop("_observed"))
        return filled_df.withColumns(
            {name: F.expr(f"array{ORIGINS}[{name}]") for name in origin_codes}
        )

    def clean(self, grid_df: DataFrame) -> DataFrame:
        """Remove outliers and interpolate nulls in `grid_df`, which may contain extra columns."""
        position = step_number(self.spec.time, self.spec.step)
        return interpolate(
            self.series(remove_outliers(grid_df, self.fences)),
            self.spec,
            position=position,
        )

    def flag(
        self, cleaned_df: DataFrame, rule: AnomalyRule = AnomalyRule()
    ) -> DataFrame:
        """Flag daily anomalies in the cleaned rows, reusing the shuffle from interpolation."""
        return flag_daily_anomalies(self.days(cleaned_df), self.spec, rule)

    def fence(self, col_name: str) -> Fence:
        """Return the outlier fence for a value column, or an unbounded fence if it has none."""
        return self.fences.get(col_name, Fence())

    def series(self, grid_df: DataFrame) -> Groups:
        """Group rows of this grid by series."""
        return group_by_series(grid_df, self.spec, largest=self.longest)

    def days(self, grid_df: DataFrame) -> Groups:
        """Group rows of this grid by series and day."""
        return group_by_series_day(
            grid_df, self.spec, largest=math.ceil(DAY / self.spec.step)
        )

    def null_cells(self) -> dict[str, int]:
        """Return the null cell counts from `stage_counts`, keyed by stage."""
        return {row.stage: row.null_cells for row in self.stage_counts().collect()}

    def stage_counts(self) -> DataFrame:
        """Return `row_count` and `null_cells` for each of the four pipeline stages.

        Interpolation leaves nulls only in all-null series, so its counts can be derived without running it.
        """
        value_cols = self.spec.values
        series_counts_df = self.on_steps.groupBy(*self.spec.keys).agg(
            *as_aliased_columns(
                {
                    name: f"max({name})"
                    for name in ("_step_count", "_input_rows", "_input_nulls")
                }
            ),
            *as_aliased_columns(
                {f"_present_{name}": f"count({name})" for name in value_cols}
            ),
            *as_aliased_columns(
                {
                    f"_kept_{name}": F.count_if(self.fence(name).admits(name))
                    for name in value_cols
                }
            ),
        )
        stages = {
            "input": ("_input_rows", ["_input_nulls"]),
            "gridded": (
                "_step_count",
                [f"_step_count - _present_{name}" for name in value_cols],
            ),
            "outliers_removed": (
                "_step_count",
                [f"_step_count - _kept_{name}" for name in value_cols],
            ),
            "filled": (
                "_step_count",
                [f"if(_kept_{name} = 0, _step_count, 0)" for name in value_cols],
            ),
        }
        stack_args = ", ".join(
            f"'{stage}', coalesce(sum({row_count}), 0), coalesce(sum({' + '.join(null_counts)}), 0)"
            for stage, (row_count, null_counts) in stages.items()
        )
        return series_counts_df.agg(
            F.expr(
                f"stack({len(stages)}, {stack_args}) AS (stage, row_count, null_cells)"
            )
        )
