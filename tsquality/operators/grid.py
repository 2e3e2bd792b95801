"""Alignment to a regular time grid that runs from each series' earliest reading to its latest.

Instead of building a separate grid and joining to it, missing steps are counted after each on-grid
reading and generated in place. The only shuffle needed is the one that groups rows by series.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsquality.functions.names import Expressions
from tsquality.functions.time import (
    DAY,
    add_steps,
    floor_time,
    to_micros,
    micros_between,
)
from tsquality.operators.groups import Groups
from tsquality.operators.joins import Lookup
from tsquality.operators.keys import (
    MERGE_AVG,
    MergeStrategy,
    Readings,
    group_by_series,
    merge_duplicate_timestamps,
)
from tsquality.series import SeriesSpec

# Generate steps in chunks of this size so that a whole gap never has to fit in one array.
_CHUNK_SIZE = 8192

# Gaps longer than this, such as those caused by a faulty clock, are generated across multiple tasks.
_LONG_GAP_STEPS = 100_000


def may_have_long_gap(step: timedelta, span_micros: int | None = None) -> bool:
    """Return whether gaps may be long enough for `repeat_rows` to repartition. An unknown span is unbounded.

    Always false for steps of a day or more: one task can easily generate a thousand years of daily rows.
    """
    return step < DAY and (
        span_micros is None or span_micros > _LONG_GAP_STEPS * to_micros(step)
    )


def repeat_rows(
    df: DataFrame, count: Column, index_col: str, repartition: bool = False
) -> DataFrame:
    """Repeat each row `count` times, with a zero-based copy index in `index_col`.

    If `repartition` is set, chunks of very large counts are distributed across tasks before being exploded.
    """
    chunk_starts = f"if(_count <= {_CHUNK_SIZE}, array(0L), sequence(0L, _count - 1, {_CHUNK_SIZE}))"
    copy_indexes = f"if(_count = 1, array(0L), sequence(_from, least(_from + {_CHUNK_SIZE}, _count) - 1))"
    chunks_df = (
        df.withColumn("_count", count)
        .where("_count > 0")
        .selectExpr("*", f"explode({chunk_starts}) AS _from")
    )
    if repartition:
        num_partitions = df.sparkSession.sparkContext.defaultParallelism
        long_gaps_df = chunks_df.where(f"_count > {_LONG_GAP_STEPS}").repartition(
            num_partitions, *chunks_df.columns
        )
        chunks_df = chunks_df.where(f"_count <= {_LONG_GAP_STEPS}").union(long_gaps_df)
    return chunks_df.selectExpr(
        "* EXCEPT (_count, _from)", f"explode({copy_indexes}) AS {index_col}"
    )


def filter_on_grid(readings: Readings, spec: SeriesSpec) -> DataFrame:
    """Return the on-grid readings, with the number of missing steps after each in `_absent_steps`.

    The first reading of each series also holds the series' `_step_count`, and its `_input_rows` and
    `_input_nulls` counts before off-grid readings were dropped. These three are null in all other rows.
    """
    ts_micros = f"unix_micros({spec.time})"
    step_micros = f"{to_micros(spec.step)}L"
    aggregates = {
        "_first": f"min({ts_micros})",
        "_last": f"max({ts_micros})",
        "_rows": "count(*)",
        "_nulls": "sum({})".format(
            " + ".join(f"int({name} IS NULL)" for name in spec.values) or "0"
        ),
    }
    on_grid = (
        group_by_series(readings, spec)
        .aggregate(aggregates)
        .where(f"({ts_micros} - _first) % {step_micros} = 0")
    )
    return (
        on_grid.recount()
        .neighbours(_time=spec.time)
        .rows.selectExpr(
            *spec.columns,
            f"(coalesce(unix_micros(_time_after) - 1, _last) - {ts_micros}) div {step_micros} AS _absent_steps",
            f"if({ts_micros} = _first, (_last - _first) div {step_micros} + 1, NULL) AS _step_count",
            f"if({ts_micros} = _first, _rows, NULL) AS _input_rows",
            f"if({ts_micros} = _first, _nulls, NULL) AS _input_nulls",
        )
    )


def add_missing_steps(
    on_grid_df: DataFrame, spec: SeriesSpec, flag: str, span_micros: int | None
) -> DataFrame:
    """Expand the output of `filter_on_grid` to the full grid. Added rows have null values and `flag` set to false."""
    repartition = may_have_long_gap(spec.step, span_micros)
    return repeat_rows(
        on_grid_df, F.expr("_absent_steps + 1"), "_later", repartition
    ).select(
        *spec.keys,
        add_steps(spec.time, "_later", spec.step).alias(spec.time),
        *(F.expr(f"if(_later = 0, {name}, NULL) AS {name}") for name in spec.values),
        F.expr("_later = 0").alias(flag),
    )


def align_to_grid(
    readings: Readings, spec: SeriesSpec, flag: str = "observed"
) -> DataFrame:
    """Return one row per step up to the latest reading, dropping off-grid readings. `flag` marks observed steps."""
    spec.require_free(flag)
    series = group_by_series(readings, spec)
    return add_missing_steps(filter_on_grid(series, spec), spec, flag, series.extent)


def aggregate_by_interval(
    readings: Readings, spec: SeriesSpec, aggregates: Expressions
) -> Groups:
    """Compute `aggregates` per series and non-empty UTC-aligned interval, timestamped at the interval start."""
    bucketed = group_by_series(readings, spec).with_columns(
        {spec.time: floor_time(spec.time, spec.step)}
    )
    return merge_duplicate_timestamps(bucketed, aggregates).recount()


def resample(
    readings: Readings, spec: SeriesSpec, merge: MergeStrategy = MERGE_AVG
) -> DataFrame:
    """Resample all readings to UTC-aligned intervals, including empty ones. Each row merges `row_count` readings."""
    intervals = aggregate_by_interval(
        readings, spec, {**merge.of(spec.values), "row_count": "count(*)"}
    )
    grid_df = align_to_grid(
        intervals, spec.with_values(*spec.values, "row_count"), flag="_observed"
    )
    return grid_df.selectExpr(*spec.columns, "coalesce(row_count, 0) AS row_count")


def average_by_interval(readings: Readings, spec: SeriesSpec) -> Groups:
    """Average the values per series and UTC-aligned interval, omitting intervals with no non-null values."""
    non_null = group_by_series(readings, spec).where(
        " OR ".join(f"{name} IS NOT NULL" for name in spec.values)
    )
    return aggregate_by_interval(non_null, spec, MERGE_AVG.of(spec.values))


def find_off_grid_rows(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Return the rows that `align_to_grid` drops, with their `offset_micros` from the preceding step."""
    start_times = Lookup.of(
        df.groupBy(*spec.keys).agg(F.min(spec.time).alias("_first")), spec.keys
    )
    offset = micros_between("_first", spec.time) % to_micros(spec.step)
    return (
        start_times.join(df)
        .withColumn("offset_micros", offset)
        .where("offset_micros > 0")
        .drop("_first")
    )
