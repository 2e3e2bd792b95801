"""Incremental recomputation of only the results that a micro-batch can affect."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsquality.functions.time import (
    HOUR,
    add_steps,
    floor_time,
    hour_bitmask,
    previous_microsecond_sql,
    utc_midnight,
    steps_between,
    utc_date,
)
from tsquality.operators.groups import Groups
from tsquality.operators.joins import Lookup
from tsquality.operators.skew import compute_group_sizes, partitioned
from tsquality.operators.summary import DATE_COL
from tsquality.sources.parquet_table import ParquetTable

TURBINE_DAY_KEY = ("turbine_id", DATE_COL)


class RecomputeScope:
    """The time intervals to recompute for a micro-batch. Only their day partitions are read and rewritten.

    Each interval belongs to one `turbine_id` and covers the half-open, hour-aligned range
    [`start_ts`, `end_ts`). No two intervals of a turbine may overlap the same day.
    """

    def __init__(self, intervals: DataFrame) -> None:
        self._stretches = Lookup.of(
            intervals.select("turbine_id", "start_ts", "end_ts"),
            ["turbine_id"],
            is_daily=F.bool_and(_interval_first_day() == _interval_last_day()),
            longest_hours=F.max(steps_between("start_ts", "end_ts", HOUR)),
        )
        days = self.day_runs.selectExpr("explode(sequence(first_day, last_day)) AS day")
        self.days: list[str] = days.agg(collect_day_partitions(F.col("day"))).first()[0]
        self.longest_hours: int | None = self._stretches.metrics["longest_hours"]

    @property
    def day_runs(self) -> DataFrame:
        """The `turbine_id` and inclusive date range (`first_day`, `last_day`) of each interval."""
        return self._stretches.rows.select(
            "turbine_id",
            _interval_first_day().alias("first_day"),
            _interval_last_day().alias("last_day"),
        )

    def inside(self, table: ParquetTable) -> DataFrame:
        """Return the table's rows within the intervals, each with its interval's `start_ts` and `end_ts`."""
        interval_lookup, rows = self._beside(table)
        return (
            interval_lookup.join(rows)
            .where(is_within_interval(_timestamp_column(table)))
            .drop("_day")
        )

    def borders(self, table: ParquetTable) -> DataFrame:
        """Return the rows in the hour before and the hour after each interval, with its `start_ts` and `end_ts`."""
        boundary_hours = self._stretches.rows.withColumn(
            "_hour", F.explode(F.array(add_steps("start_ts", -1, HOUR), "end_ts"))
        )
        pruning_metrics = {
            "days": collect_day_partitions(utc_date("_hour")),
            "clock": F.bit_or(hour_bitmask("_hour")),
        }
        lookup = Lookup.of(boundary_hours, ["turbine_id", "_hour"], **pruning_metrics)
        rows = table.read(lookup.metrics["days"]).withColumn(
            "_hour", floor_time(table.layout.split_by, HOUR)
        )
        return lookup.join(
            rows.where(
                hour_bitmask("_hour").bitwiseAND(lookup.metrics["clock"] or 0) != 0
            )
        ).drop("_hour")

    def grouped(
        self, table: ParquetTable, boundary_rows: DataFrame | None = None
    ) -> Groups:
        """Group the rows from `inside` and any `boundary_rows` by interval, ordered by time.

        The rows are shuffled once, by turbine. The interval join and all windows over the intervals
        reuse that partitioning.
        """
        rows = table.read(self.days).withColumn(
            "_border_of", F.lit(None).cast("timestamp")
        )
        hot_keys, _, row_count = compute_group_sizes(rows, ["turbine_id"])
        if boundary_rows is not None:
            rows = rows.unionByName(
                boundary_rows.withColumnRenamed("start_ts", "_border_of").drop("end_ts")
            )
        matches_interval = F.coalesce(
            F.col("_border_of") == F.col("start_ts"),
            is_within_interval(_timestamp_column(table)),
        )

        def join_intervals(df: DataFrame, intervals: DataFrame) -> DataFrame:
            return (
                df.join(intervals, "turbine_id")
                .where(matches_interval)
                .drop("_border_of")
            )

        intervals, non_hot_rows = self._stretches.rows, (
            rows if hot_keys is None else rows.where(~hot_keys.condition)
        )
        if self._stretches.is_small:
            intervals = F.broadcast(intervals)
            non_hot_rows = (
                non_hot_rows.join(intervals, "turbine_id")
                .where(matches_interval)
                .select(*rows.columns)
            )
        else:
            intervals = intervals.hint("shuffle_hash")
        non_hot_rows = join_intervals(
            partitioned(non_hot_rows, ["turbine_id"], row_count), intervals
        )
        groups = Groups(
            ("turbine_id", "start_ts", "end_ts"), (table.layout.split_by,), non_hot_rows
        )
        if hot_keys is None:
            return groups
        hot_rows = join_intervals(
            rows.where(hot_keys.condition),
            F.broadcast(self._stretches.rows.where(hot_keys.condition)),
        )
        return replace(groups, hot=hot_rows, slices=hot_keys.slices)

    def replace(self, table: ParquetTable, rows: DataFrame) -> None:
        """Overwrite the table's rows within the intervals with `rows`."""
        interval_lookup, existing_rows = self._beside(table)
        out_of_scope_rows = interval_lookup.unmatched(
            existing_rows, is_within_interval(_timestamp_column(table))
        )
        table.overwrite(
            table.layout.conform(out_of_scope_rows).union(table.layout.conform(rows)),
            covering=self.days,
        )

    def _beside(self, table: ParquetTable) -> tuple[Lookup, DataFrame]:
        """Return the interval lookup and the rows of the affected day partitions.

        Single-day intervals are numerous, so the day is added to the join key when no interval spans multiple days.
        """
        rows = table.read(self.days)
        if not self._stretches.metrics["is_daily"]:
            return self._stretches, rows
        intervals_with_day = self._stretches.rows.withColumn(
            "_day", _interval_first_day()
        )
        daily_lookup = replace(
            self._stretches, rows=intervals_with_day, keys=["turbine_id", "_day"]
        )
        return daily_lookup, rows.withColumn("_day", table.partition)


def _interval_first_day() -> Column:
    return utc_date("start_ts")


def _interval_last_day() -> Column:
    return utc_date(previous_microsecond_sql("end_ts"))


def read_turbine_days(table: ParquetTable, turbine_days: DataFrame) -> DataFrame:
    """Read the rows for the given turbine-day keys and add `stat_date`. Other day partitions are pruned."""
    lookup = Lookup.of(
        turbine_days.dropna().distinct(),
        TURBINE_DAY_KEY,
        days=collect_day_partitions(F.col(DATE_COL)),
    )
    return lookup.join(
        table.read(lookup.metrics["days"]).withColumn(DATE_COL, table.partition), "semi"
    )


def is_within_interval(timestamp: Column) -> Column:
    """Check whether `timestamp` falls within the row's [`start_ts`, `end_ts`) interval."""
    return (timestamp >= F.col("start_ts")) & (timestamp < F.col("end_ts"))


def build_turbine_calendars(stored: DataFrame, changed: DataFrame) -> Groups:
    """Return each turbine's days in date order, with `is_stored` and `is_changing` flagging their source.

    There is one row per turbine and calendar day, so no turbine can be a hot key.
    """
    stored = stored.selectExpr("*", "true AS is_stored")
    changed = changed.selectExpr("*", "true AS is_changing")
    return Groups(
        ("turbine_id",),
        (DATE_COL,),
        stored.join(changed, list(TURBINE_DAY_KEY), "full"),
    )


def _timestamp_column(table: ParquetTable) -> Column:
    column_name = table.layout.split_by
    return (
        utc_midnight(column_name)
        if table.layout.columns[column_name] == "date"
        else F.col(column_name)
    )


def collect_day_partitions(day: Column) -> Column:
    """Return an aggregate expression that collects the distinct days as partition value strings."""
    return F.collect_set(day).cast("array<string>")
