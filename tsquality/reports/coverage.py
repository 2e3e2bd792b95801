"""Data coverage reports: daily completeness, inactive turbines, stuck sensors and arrival delays."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsquality.functions.names import as_aliased_columns
from tsquality.functions.time import (
    DAY,
    HOUR,
    floor_time,
    hour_bitmask,
    to_micros,
    micros_between,
    step_number,
    steps_between,
)
from tsquality.operators.columns import nullify_non_finite
from tsquality.operators.grid import align_to_grid
from tsquality.operators.keys import Readings, group_by_series, drop_null_keys
from tsquality.operators.quantiles import (
    group_sorted_values,
    percentile,
    rank_values,
    value_counts,
)
from tsquality.operators.runs import find_constant_runs
from tsquality.operators.summary import DATE_COL, with_date
from tsquality.series import MEASURES, TURBINES
from tsquality.sources.messages import KEEP_LATEST_MESSAGE
from tsquality.workspace import checkpoint_with


def compute_daily_completeness(messages: DataFrame) -> DataFrame:
    """Return the hours reported, hours with all measures, and last arrival time per turbine and date.

    Includes every date between the turbine's first and last reading.
    """
    is_complete = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in MEASURES))
    daily_aggs = {
        "reported": F.bit_or(hour_bitmask("ts")),
        "complete": F.bit_or(F.when(is_complete, hour_bitmask("ts"))),
        "last_received_at": F.max("received_at"),
    }
    spec = TURBINES.with_values("received_at", *MEASURES)
    daily_series = group_by_series(
        nullify_non_finite(messages, MEASURES), spec, KEEP_LATEST_MESSAGE
    ).transform(
        lambda df: df.groupBy("turbine_id", floor_time("ts", DAY).alias("ts")).agg(
            *as_aliased_columns(daily_aggs)
        )
    )
    daily_grid_df = align_to_grid(
        daily_series, replace(TURBINES, values=tuple(daily_aggs), step=DAY)
    )
    return with_date(daily_grid_df, TURBINES).selectExpr(
        "turbine_id",
        DATE_COL,
        "coalesce(bit_count(reported), 0) AS hours_reported",
        "coalesce(bit_count(complete), 0) AS hours_complete",
        "bit_count(reported) <=> 24 AS whole_day",
        "last_received_at",
    )


def find_inactive_turbines(readings: DataFrame, max_lag: timedelta = DAY) -> DataFrame:
    """Return turbines more than `max_lag` behind the fleet's latest reading, with their last known power output."""
    latest_aggs = {
        "last_ts": "max(ts)",
        "last_power_output": "max_by(power_output, if(power_output IS NULL, NULL, ts))",
    }
    latest_df, metrics = checkpoint_with(
        readings.groupBy("turbine_id").agg(*as_aliased_columns(latest_aggs)),
        latest="coalesce(unix_micros(max(last_ts)), 0)",
    )
    fleet_latest_ts = f"timestamp_micros({metrics['latest']}L)"
    return latest_df.where(
        micros_between("last_ts", fleet_latest_ts) > to_micros(max_lag)
    ).select(
        "turbine_id",
        "last_ts",
        steps_between("last_ts", fleet_latest_ts, HOUR).alias("silent_hours"),
        "last_power_output",
    )


def find_stuck_sensors(
    readings: Readings, min_duration: timedelta = 6 * HOUR
) -> DataFrame:
    """Find constant-value runs lasting at least `min_duration`. Zeros are normal for an idle turbine and are ignored."""
    runs_df = find_constant_runs(readings, TURBINES).where("value != 0")
    stuck_df = runs_df.where(
        micros_between("start_ts", "end_ts") >= to_micros(min_duration)
    )
    return stuck_df.withColumnRenamed("value", "stuck_value")


def estimate_coverage(messages: DataFrame) -> DataFrame:
    """Count messages and estimate distinct turbines and turbine-hours per date. Only sketches are shuffled."""
    count_aggs = {
        "row_count": "count(*)",
        "turbines": _estimate_distinct(F.col("turbine_id")),
        "turbine_hours": _estimate_distinct(
            F.xxhash64("turbine_id", step_number("ts", HOUR))
        ),
    }
    return (
        with_date(drop_null_keys(messages, TURBINES), TURBINES)
        .groupBy(DATE_COL)
        .agg(*as_aliased_columns(count_aggs))
    )


def delay_percentiles(messages: DataFrame) -> DataFrame:
    """Compute the p50, p90, p99 and maximum arrival delay per date.

    Delay is measured from the end of a reading's day to its first arrival, rounded up to whole hours.
    It is 0 for readings that arrive on the same day.
    """
    first_arrivals_df = (
        drop_null_keys(messages, TURBINES)
        .groupBy(*TURBINES.identity)
        .agg(F.expr("min(received_at) AS arrival"))
    )
    delay_micros = f"greatest(unix_micros(arrival) - (unix_date({DATE_COL}) + 1) * {to_micros(DAY)}L, 0)"
    delays_df = with_date(first_arrivals_df, TURBINES).selectExpr(
        DATE_COL,
        f"({delay_micros} + {to_micros(HOUR) - 1}L) div {to_micros(HOUR)}L AS value",
    )
    counts_df, metrics = checkpoint_with(
        value_counts(delays_df, [DATE_COL]), delays="count(*)"
    )
    percentile_aggs = {
        f"p{percent}_hours": percentile(percent) for percent in (50, 90, 99)
    }
    return (
        rank_values(
            group_sorted_values(counts_df, [DATE_COL], largest=metrics["delays"])
        )
        .rows.groupBy(DATE_COL)
        .agg(
            *as_aliased_columns(
                {
                    "reading_count": "sum(copies)",
                    **percentile_aggs,
                    "max_hours": "max(value)",
                }
            )
        )
    )


def _estimate_distinct(column: Column) -> Column:
    """Estimate the distinct count with a Theta sketch, independent of row order.

    Exact up to 2^14 distinct values, with a standard error of 0.8% beyond that.
    """
    return F.theta_sketch_estimate(F.theta_sketch_agg(column, 14))
