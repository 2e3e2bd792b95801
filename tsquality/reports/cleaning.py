"""Reports on how imputation and outlier handling affect the cleaning pipeline's results."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsquality.functions.names import as_aliased_columns
from tsquality.operators.anomalies import AnomalyRule
from tsquality.operators.cleaning import CleanedSeries
from tsquality.operators.columns import explode_labelled_rows
from tsquality.operators.outliers import remove_outliers


def backtest_fills(cleaned: CleanedSeries) -> DataFrame:
    """Compute the mean absolute error of linear interpolation and forward fill per series and measure.

    `trials` counts the time steps where the previous, current and next values are all non-null.
    """
    spec = cleaned.spec
    grid = cleaned.series(remove_outliers(cleaned.grid, cleaned.fences))
    grid = (
        grid.with_columns({"_values": F.struct(*spec.values)})
        .neighbours("_values")
        .rows
    )
    error_aggs = {}
    for name in spec.values:
        prev_col = f"_values_before.{name}"
        next_col = f"_values_after.{name}"
        error_aggs[name] = {
            "trials": f"count({name}, {prev_col}, {next_col})",
            "linear_error": f"avg(abs({name} - ({prev_col} + {next_col}) / 2))",
            "carry_error": f"avg(abs({name} - {prev_col})) FILTER (WHERE {next_col} IS NOT NULL)",
        }
    return (
        grid.groupBy(*spec.keys)
        .agg(explode_labelled_rows("measure_name", error_aggs))
        .where("trials > 0")
    )


def compare_outlier_policies(
    cleaned: CleanedSeries, target: str = "power_output"
) -> DataFrame:
    """Count each series' outliers, its anomaly flags with and without outlier removal, and the flags that differ."""
    # The copied column has no fence, so one pass fills the series both with and without its outliers.
    comparison = replace(cleaned, spec=cleaned.spec.with_values(target, "unfenced"))
    grid_df = cleaned.grid.withColumns(
        {"unfenced": F.col(target), "outlier": ~cleaned.fence(target).admits(target)}
    )
    flagged_df = comparison.flag(
        comparison.clean(grid_df), AnomalyRule("unfenced", flag="kept")
    )
    flagged_df = comparison.flag(flagged_df, AnomalyRule(target, flag="removed"))
    count_aggs = {
        "outliers": "count_if(outlier)",
        "flags_kept": "count_if(kept)",
        "flags_removed": "count_if(removed)",
        "flags_changed": "count_if(kept != removed)",
    }
    return flagged_df.groupBy(*cleaned.spec.keys).agg(*as_aliased_columns(count_aggs))
