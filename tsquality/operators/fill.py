"""Interpolation of missing values and missing rows from neighbouring readings in the same series."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsquality.functions.numbers import TOLERANCE
from tsquality.functions.time import (
    add_steps,
    previous_microsecond_sql,
    micros_between,
    step_number,
    step_start,
    steps_between,
)
from tsquality.operators.grid import may_have_long_gap, repeat_rows
from tsquality.operators.keys import Readings, group_by_series
from tsquality.series import SeriesSpec

# Takes (start, end, done, length) and returns the value at fraction `done / length` from `start` to `end`.
Interpolator = Callable[[Column, Column, Column, Column], Column]


def straight_line(start: Column, end: Column, done: Column, length: Column) -> Column:
    """Interpolate linearly between `start` and `end`."""
    return start + (end - start) * done / length


def shorter_arc(start: Column, end: Column, done: Column, length: Column) -> Column:
    """Interpolate directions in [0, 360) along the shorter arc, going clockwise if they are opposite."""
    clockwise_delta = F.pmod(end - start, F.lit(360.0))
    signed_delta = F.when(
        clockwise_delta > 180 + TOLERANCE, clockwise_delta - 360
    ).otherwise(clockwise_delta)
    direction = F.pmod(start + signed_delta * done / length, F.lit(360.0))
    return F.when(direction >= 360 - TOLERANCE, 0.0).otherwise(direction)


def interpolate(
    readings: Readings,
    spec: SeriesSpec,
    *,
    position: Column | None = None,
    blend: Interpolator = straight_line,
) -> DataFrame:
    """Interpolate nulls in all value columns using a single sort. Other columns are preserved.

    Interior nulls are interpolated with `blend` (linear by default), leading and trailing nulls take
    the nearest non-null value, and an all-null series stays null. Distance is measured in rows unless
    a `position` expression is given.
    """
    series = group_by_series(readings, spec)
    indexed = (
        series.numbered("_at")
        if position is None
        else series.with_columns({"_at": position})
    )
    source_cols = {}
    position_exprs = {}
    fill_exprs = {}
    for name in spec.values:
        value_col = f"_{name}_value"
        position_col = f"_{name}_at"
        source_cols[value_col], position_exprs[position_col] = (
            name,
            f"if({name} IS NULL, NULL, _at)",
        )
        start = F.expr(f"{value_col}_before")
        end = F.expr(f"{value_col}_after")
        offset = F.expr(f"_at - {position_col}_before")
        length = F.expr(f"{position_col}_after - {position_col}_before")
        fill_exprs[name] = F.coalesce(
            name, blend(start, end, offset, length), start, end
        )
    with_neighbours = indexed.with_columns(position_exprs).neighbours(
        *position_exprs, **source_cols
    )
    return with_neighbours.rows.withColumns(fill_exprs).select(*series.columns)


def interpolate_directions(
    readings: Readings, spec: SeriesSpec, col_name: str
) -> DataFrame:
    """Interpolate a column of compass directions along the shorter arc and add a `was_filled` flag.

    360 degrees is normalised to 0, and values outside [0, 360] are treated as missing.
    """
    normalised = f"if({col_name} BETWEEN 0 AND 360, abs({col_name}) % 360, NULL)"
    series = group_by_series(readings, spec).with_columns(
        {col_name: normalised, "was_filled": f"{normalised} IS NULL"}
    )
    filled_df = interpolate(series, spec.with_values(col_name), blend=shorter_arc)
    return filled_df.withColumn(
        "was_filled", F.expr(f"was_filled AND {col_name} IS NOT NULL")
    )


def with_next_reading(readings: Readings, spec: SeriesSpec) -> DataFrame:
    """Return the series columns plus a `_next` struct holding the next reading's timestamp and values."""
    series = group_by_series(readings, spec).with_columns(
        {"_reading": F.struct(spec.time, *spec.values)}
    )
    return series.neighbours("_reading").rows.selectExpr(
        *spec.columns, "_reading_after AS _next"
    )


def interpolate_gaps(
    pairs_df: DataFrame, spec: SeriesSpec, span_micros: int | None = None
) -> DataFrame:
    """Generate the missing rows in each `with_next_reading` pair, at whole steps after the earlier reading.

    Values are interpolated linearly in time; `gap_rows` is the number of rows generated for the gap.
    `span_micros` is a known upper bound on the time between paired readings.
    """
    spec.require_free("gap_rows")
    gaps_df = pairs_df.withColumn(
        "gap_rows",
        steps_between(
            spec.time, previous_microsecond_sql(f"_next.{spec.time}"), spec.step
        ),
    )
    steps_df = repeat_rows(
        gaps_df, F.col("gap_rows"), "_index", may_have_long_gap(spec.step, span_micros)
    )
    return steps_df.withColumn(
        "_step", add_steps(spec.time, "_index + 1", spec.step)
    ).select(
        *spec.keys,
        F.expr(f"_step AS {spec.time}"),
        *_interpolate_at_step(spec),
        "gap_rows",
    )


def interpolate_to_clock_steps(
    pairs_df: DataFrame, spec: SeriesSpec, span_micros: int | None = None
) -> DataFrame:
    """Interpolate `with_next_reading` pairs linearly in time at every UTC-aligned step.

    `prev_ts` and `next_ts` are the source readings' timestamps; both equal the step on an exact match.
    `span_micros` is a known upper bound on the time between paired readings.
    """
    # Each reading covers the steps from its own timestamp (inclusive) to the next reading's (exclusive).
    prev_step = step_number(previous_microsecond_sql(spec.time), spec.step)
    last_step = step_number(
        f"coalesce({previous_microsecond_sql(f'_next.{spec.time}')}, {spec.time})",
        spec.step,
    )
    repartition = may_have_long_gap(spec.step, span_micros)
    steps_df = repeat_rows(
        pairs_df.withColumn("_passed", prev_step),
        last_step - prev_step,
        "_index",
        repartition,
    )
    return steps_df.withColumn(
        "_step", step_start("_passed + _index + 1", spec.step)
    ).select(
        *spec.keys,
        F.expr(f"_step AS {spec.time}"),
        *_interpolate_at_step(spec),
        F.expr(f"{spec.time} AS prev_ts"),
        F.expr(f"if(_step = {spec.time}, _step, _next.{spec.time}) AS next_ts"),
    )


def _interpolate_at_step(spec: SeriesSpec) -> list[Column]:
    """Interpolate each value at `_step` between paired readings. If either value is null, use the other."""
    elapsed = micros_between(spec.time, "_step")
    duration = micros_between(spec.time, f"_next.{spec.time}")
    values = []
    for name in spec.values:
        start, end = F.expr(name), F.expr(f"_next.{name}")
        values.append(
            F.coalesce(
                F.when(elapsed > 0, straight_line(start, end, elapsed, duration)),
                start,
                end,
            ).alias(name)
        )
    return values
