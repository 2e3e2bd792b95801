"""Gaps-and-islands operators for runs of nulls, constant values, flagged steps and reporting periods."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsquality.functions.time import (
    DAY,
    HOUR,
    floor_time,
    hour_bitmask,
    to_micros,
    micros_between,
    step_number,
    step_start,
)
from tsquality.operators.columns import explode_labelled_rows
from tsquality.operators.groups import Groups
from tsquality.operators.keys import Readings, group_by_series
from tsquality.series import SeriesSpec

_FULL_DAY_MASK = 2**24 - 1
_NULL_RUN_COLUMNS = (
    "prev_value",
    "next_value",
    "diff",
    "missing_seq",
    "change",
    "group_identifier",
    "cum_sum",
    "step",
)


def describe_null_runs(
    readings: Readings, spec: SeriesSpec, col_name: str
) -> DataFrame:
    """Add diagnostic columns showing how nulls in `col_name` are linearly interpolated.

    `prev_value`, `next_value`, `diff`: the surrounding values and their difference; series edges use the nearest for both.
    `missing_seq`: 1 for a null, else 0. `change`: 1 where `missing_seq` differs from the previous row.
    `group_identifier`: the run ID, computed as the cumulative sum of `change`.
    `cum_sum`: the row's position in its null run. `step`: the increment per row within that run.
    A null is filled with `prev_value + step * cum_sum`.
    """
    spec.require_free(*_NULL_RUN_COLUMNS)
    series = group_by_series(readings, spec)
    annotated_series = (
        series.numbered("_at")
        .aggregate({"_length": "count(*)"})
        .with_columns({"_known": f"if({col_name} IS NULL, NULL, _at)"})
        .neighbours("_known", _value=col_name)
        .with_columns(
            {
                "_opened": "coalesce(_known_before, -1)",
                "_closed": "coalesce(_known_after, _length)",
            }
        )
        .with_columns({"change": f"int(({col_name} IS NULL) != (_opened < _at - 1))"})
        .sum_before({"_changes": "change"})
    )
    prev_value = f"coalesce({col_name}, _value_before, _value_after)"
    next_value = f"coalesce({col_name}, _value_after, _value_before)"
    return annotated_series.rows.selectExpr(
        *series.columns,
        f"{prev_value} AS prev_value",
        f"{next_value} AS next_value",
        f"{next_value} - {prev_value} AS diff",
        f"int({col_name} IS NULL) AS missing_seq",
        "change",
        "_changes + change AS group_identifier",
        f"if({col_name} IS NULL, _at - _opened, 0) AS cum_sum",
        f"({next_value} - {prev_value}) / (_closed - _opened) AS step",
    )


def find_constant_runs(readings: Readings, spec: SeriesSpec) -> DataFrame:
    """Find runs of two or more consecutive rows with equal non-null values, per `measure_name`.

    Each run has a `start_ts`, `end_ts`, `reading_count` and `value`. All columns share one sort, and
    only boundary rows are kept for pairing each run's start with its end.
    """
    start_exprs, end_exprs, run_exprs = {}, {}, {}
    for col_name in spec.values:
        equals_prev, equals_next = (
            f"({col_name} = _values_{side}.{col_name})" for side in ("before", "after")
        )
        start_exprs[f"_{col_name}_open"] = (
            f"if({equals_next} AND {equals_prev} IS NOT TRUE, struct(_at, {spec.time}), NULL)"
        )
        end_exprs[f"_{col_name}_close"] = (
            f"if({equals_prev} AND {equals_next} IS NOT TRUE, {spec.time}, NULL)"
        )
        run_exprs[col_name] = {
            "start_ts": f"_{col_name}_open_before.{spec.time}",
            "end_ts": f"_{col_name}_close",
            "reading_count": f"_at - _{col_name}_open_before._at + 1",
            "value": col_name,
        }
    boundaries = (
        group_by_series(readings, spec)
        .with_columns({"_values": F.struct(*spec.values)})
        .neighbours("_values")
        .numbered("_at")
        .with_columns(start_exprs | end_exprs)
        .where(
            " OR ".join(
                f"{col_name} IS NOT NULL" for col_name in start_exprs | end_exprs
            )
        )
    )
    paired_df = boundaries.recount().neighbours(*start_exprs).rows
    return paired_df.select(
        *spec.keys, explode_labelled_rows("measure_name", run_exprs)
    ).where("end_ts IS NOT NULL")


def merge_consecutive_steps(
    steps: Readings, spec: SeriesSpec, *aggregates: Column
) -> DataFrame:
    """Merge consecutive grid steps into runs with `start_ts`, `end_ts`, `step_count` and `aggregates`."""
    numbered_df = group_by_series(steps, spec).numbered("_at").rows
    return (
        numbered_df.groupBy(
            *spec.keys, (step_number(spec.time, spec.step) - F.col("_at")).alias("_run")
        )
        .agg(
            *_period_bounds(spec.time, spec.time),
            F.expr("count(*) AS step_count"),
            *aggregates,
        )
        .drop("_run")
    )


def silent_hours(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Find gaps in each series: runs of UTC clock hours with no data, between two hours with data.

    Rows are pre-aggregated to one hour bitmask per series and day, so the window holds at most 366 rows
    per year regardless of sampling rate. A mask's bit length is its last hour with data plus one.
    """
    daily = df.groupBy(*spec.keys, step_number(spec.time, DAY).alias("_day"))
    daily = daily.agg(F.bit_or(hour_bitmask(spec.time)).alias("_mask"))
    window = Window.partitionBy(*spec.keys).orderBy("_day")
    candidate_gaps_df = (
        daily.withColumn(
            "_silent_since",
            F.lag(F.expr("_day * 24 + length(bin(_mask))")).over(window),
        )
        .where(f"_mask != {_FULL_DAY_MASK} OR _silent_since < _day * 24")
        .selectExpr("*", "explode(sequence(0, 23)) AS _hour")
        .where("getbit(_mask & ~shiftleft(_mask, 1), _hour) = 1")
        .selectExpr(
            "*",
            "_day * 24 + _hour AS _resumed",
            "_mask & (shiftleft(1, _hour) - 1) AS _earlier",
        )
        .selectExpr(
            "*",
            "if(_earlier = 0, _silent_since, _day * 24 + length(bin(_earlier))) AS _stopped",
        )
    )
    return candidate_gaps_df.where("_stopped < _resumed").select(
        *spec.keys,
        step_start("_stopped", HOUR).alias("gap_start"),
        step_start("_resumed - 1", HOUR).alias("gap_end"),
        F.expr("_resumed - _stopped AS missing_hours"),
    )


def bucket_into_periods(
    df: DataFrame, spec: SeriesSpec, interval: timedelta
) -> DataFrame:
    """Aggregate rows to at most one period (`start_ts`, `end_ts`) per series and time bucket of length `interval`."""
    grouped = df.groupBy(*spec.keys, floor_time(spec.time, interval).alias("_interval"))
    return grouped.agg(*_period_bounds(spec.time, spec.time)).drop("_interval")


def merge_periods(
    periods: DataFrame | Groups,
    keys: Sequence[str],
    max_gap: timedelta = timedelta(0),
    largest: int | None = None,
) -> DataFrame:
    """Merge periods that overlap or are at most `max_gap` apart. `largest` is a known upper bound on periods per key."""
    groups = (
        periods
        if isinstance(periods, Groups)
        else Groups.of(periods, keys, largest=largest)
    )
    sessionized = (
        groups.subdivide([], order=["start_ts", "end_ts"])
        .max_before({"_reached": "end_ts"})
        .where("_reached IS NULL OR end_ts > _reached")
        .with_columns(
            {
                "_break": F.when(
                    micros_between("_reached", "start_ts") > to_micros(max_gap), 1
                ).otherwise(0)
            }
        )
        .sum_before({"_breaks": "_break"})
    )
    grouped = sessionized.rows.groupBy(*keys, F.expr("_breaks + _break AS _period"))
    return grouped.agg(*_period_bounds("start_ts", "end_ts")).drop("_period")


def _period_bounds(start_col: str, end_col: str) -> tuple[Column, Column]:
    return F.min(start_col).alias("start_ts"), F.max(end_col).alias("end_ts")
