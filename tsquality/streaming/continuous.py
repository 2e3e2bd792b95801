"""Streaming jobs whose results cross day boundaries: the cleaned series, gap fills and reporting periods.

A late or corrected value affects every interpolated value between the previous and next known values.
Jobs that fill gaps look up those bounds in their `CoverageIndex`, then read and recompute only that range.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsquality.functions.names import as_aliased_columns
from tsquality.functions.time import HOUR, add_steps, to_micros, utc_midnight, utc_date
from tsquality.operators.cleaning import CleanedSeries
from tsquality.operators.columns import nullify_non_finite
from tsquality.operators.fill import interpolate_gaps, with_next_reading
from tsquality.operators.grid import filter_on_grid, average_by_interval
from tsquality.operators.groups import Groups
from tsquality.operators.incremental import filter_after_watermarks
from tsquality.operators.joins import Lookup
from tsquality.operators.keys import group_by_series, drop_null_keys
from tsquality.operators.runs import merge_periods, bucket_into_periods
from tsquality.operators.summary import (
    DATE_COL,
    statistic_names,
    summarise_days,
    with_date,
)
from tsquality.series import MEASURES, POWER, TURBINES
from tsquality.sources.layouts import TableLayout
from tsquality.sources.messages import (
    KEEP_LATEST_MESSAGE,
    message_log_layout,
    quarantine_messages,
)
from tsquality.streaming.baseline import get_or_create_watermarks_and_fences
from tsquality.streaming.coverage import COVERAGE_RUNS_LAYOUT, CoverageIndex
from tsquality.streaming.revision import (
    TURBINE_DAY_KEY,
    RecomputeScope,
    build_turbine_calendars,
    is_within_interval,
    collect_day_partitions,
    read_turbine_days,
)
from tsquality.streaming.runner import POWER_READING_COLUMNS, KEY_COLUMNS, StreamJob
from tsquality.workspace import (
    checkpoint,
    checkpoint_with,
    run_concurrently,
    materialize,
)

LIVE_SERIES = TableLayout(
    {
        "turbine_id": "bigint",
        "ts": "timestamp",
        **dict.fromkeys(MEASURES, "double"),
        "is_anomaly": "boolean",
    },
    key=("turbine_id", "ts"),
    split_by="ts",
)
LIVE_SUMMARIES = TableLayout(
    {
        "turbine_id": "bigint",
        DATE_COL: "date",
        **dict.fromkeys(statistic_names("power_output"), "double"),
        **{f"measured_{name}": "bigint" for name in MEASURES},
    },
    key=TURBINE_DAY_KEY,
    split_by=DATE_COL,
)
FILLS = TableLayout(
    {
        "turbine_id": "bigint",
        "hour_ts": "timestamp",
        "power_output": "double",
        "gap_hours": "bigint",
    },
    key=("turbine_id", "hour_ts"),
    split_by="hour_ts",
)
LAST_KNOWN_HOURS = TableLayout(
    {"turbine_id": "bigint", "ts": "timestamp"}, key=("turbine_id", "ts"), split_by="ts"
)
PERIODS = TableLayout(
    {"turbine_id": "bigint", "start_ts": "timestamp", "end_ts": "timestamp"},
    key=("turbine_id", "start_ts"),
    split_by="end_ts",
)

REPORTING_PAUSE = timedelta(minutes=90)

# Each interval in a recompute scope is processed as an independent series.
_STRETCHES = replace(TURBINES, keys=("turbine_id", "start_ts", "end_ts"))
_CALENDAR_ENDS = {"first_day": f"min({DATE_COL})", "last_day": f"max({DATE_COL})"}


class ContinuousLoad(StreamJob):
    """Maintains a cleaned hourly `series` with anomaly flags, and its daily `summaries`.

    Only readings after the `stored` series' watermarks are processed, using that series' outlier fences.
    Both the watermarks and the fences are fixed on the first run.
    """

    def __init__(self, spark: SparkSession, folder: str, stored: DataFrame) -> None:
        super().__init__(spark, folder)
        self.marks, self.fences = get_or_create_watermarks_and_fences(stored, folder)
        self.log = self.table("log", message_log_layout(TURBINES))
        self.series = self.table("series", LIVE_SERIES)
        self.summaries = self.table("summaries", LIVE_SUMMARIES)
        predicates = {
            "stored": "true",
            **{name: f"measured_{name} > 0" for name in MEASURES},
        }
        self.coverage = CoverageIndex(
            self.table("coverage", COVERAGE_RUNS_LAYOUT), self.summaries, predicates
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming = nullify_non_finite(
            self._after_marks(drop_null_keys(batch, TURBINES)), MEASURES
        )
        scope, *_ = run_concurrently(
            self.spark,
            lambda: self._revision(incoming),
            lambda: self.log.append(incoming, rebalance=False),
            lambda: quarantine_messages(batch, f"{self.folder}/quarantine"),
        )
        if not scope.days:
            return
        # Rows adjacent to an interval preserve grid alignment and lie on the interpolation lines to values beyond them.
        boundary_rows = scope.borders(self.series).selectExpr(
            *_STRETCHES.columns, "0L AS reading_id"
        )
        readings = group_by_series(
            scope.grouped(self.log, nullify_non_finite(boundary_rows, MEASURES)),
            _STRETCHES,
            KEEP_LATEST_MESSAGE,
        )
        hourly_rows = materialize(
            reduce(
                DataFrame.union,
                (self._steps(subset, scope) for subset in readings.apart()),
            )
        )
        observed_counts = as_aliased_columns(
            {f"measured_{name}": f"count_if({name}_observed)" for name in MEASURES}
        )
        scope.replace(self.series, hourly_rows)
        scope.replace(
            self.summaries,
            summarise_days(hourly_rows, TURBINES, "power_output", *observed_counts),
        )
        # Update the coverage index last, because a retried batch uses it to decide what to recompute.
        self.coverage.revise(scope)

    def _after_marks(self, rows: DataFrame) -> DataFrame:
        """Keep rows after their turbine's watermark. Watermarks are fixed, so most rows exceed them all and skip the join."""
        if self.marks.is_empty:
            return rows
        is_recent = F.col("ts") > F.timestamp_micros(
            F.lit(self.marks.metrics["last_micros"])
        )
        return rows.where(is_recent).union(
            filter_after_watermarks(
                rows.where(~is_recent.eqNullSafe(True)), self.marks, TURBINES
            )
        )

    def _steps(self, readings: Groups, scope: RecomputeScope) -> DataFrame:
        """Return cleaned, flagged hourly rows within the scope. `<measure>_observed` marks non-imputed values."""
        aligned_readings = filter_on_grid(readings, _STRETCHES)
        cleaned = CleanedSeries(
            _STRETCHES, aligned_readings, self.fences, longest=scope.longest_hours + 2
        )
        flagged = cleaned.flag(
            cleaned.with_origins().where(is_within_interval(F.col("ts")))
        )
        observed_flags = {
            f"{name}_observed": f"{name}_origin = 'observed'" for name in MEASURES
        }
        return flagged.select(*LIVE_SERIES.columns, *as_aliased_columns(observed_flags))

    def _revision(self, incoming: DataFrame) -> RecomputeScope:
        """Return the recompute scope, in whole days, for the days changed by `incoming`.

        A changed day affects the preceding day with data, from which the grid may now extend. For each measure
        that has or had a value on the changed day, it also affects all days out to the nearest ones with a value.
        A change on or before a turbine's first day may shift its entire grid. A turbine's latest reading may
        fall on the day after its last grid point.
        """
        valid_counts = {
            f"new_{name}": F.count_if(self.fences[name].admits(name))
            for name in MEASURES
        }
        changed_days = (
            with_date(incoming, TURBINES)
            .groupBy(*TURBINE_DAY_KEY)
            .agg(*as_aliased_columns(valid_counts))
        )
        start_exprs = [DATE_COL, f"greatest({DATE_COL}_before, stored_before)"]
        end_exprs = [DATE_COL, "if(stored_before IS NULL, last_day, NULL)"]
        for name in MEASURES:
            has_value = f"new_{name} > 0 OR had_{name}"
            start_exprs.append(
                f"if({has_value}, coalesce({name}_before, first_day), NULL)"
            )
            end_exprs.append(f"if({has_value}, coalesce({name}_after, last_day), NULL)")
        date_bounds = {
            "first_day": f"min(least({DATE_COL}, first_stored))",
            "last_day": f"max(greatest({DATE_COL}, last_stored))",
        }
        intervals = (
            Groups(TURBINES.keys, (DATE_COL,), self.coverage.around(changed_days))
            .neighbours(DATE_COL)
            .aggregate(date_bounds)
            .with_columns(
                {
                    "earliest": f"least({', '.join(start_exprs)})",
                    "latest": f"greatest({', '.join(end_exprs)})",
                }
            )
            .with_columns(
                {
                    "start_ts": utc_midnight("earliest"),
                    "end_ts": utc_midnight("latest + 1 + int(latest = last_day)"),
                }
            )
        )
        return RecomputeScope(merge_periods(intervals, TURBINES.keys))


class GapFills(StreamJob):
    """Maintains `fills`: interpolated power for each clock hour between known hours, updated as late data arrives."""

    message_columns = POWER_READING_COLUMNS

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.log = self.table("log", message_log_layout(POWER))
        self.fills = self.table("fills", FILLS)
        self.last_known_hours = self.table("last_known_hours", LAST_KNOWN_HOURS)
        self.coverage = CoverageIndex(
            self.table("coverage", COVERAGE_RUNS_LAYOUT),
            self.last_known_hours,
            {"power": "true"},
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming = nullify_non_finite(drop_null_keys(batch, POWER), POWER.values)
        scope, _ = run_concurrently(
            self.spark,
            lambda: self._revision(incoming),
            lambda: self.log.append(incoming, rebalance=False),
        )
        if not scope.days:
            return
        spec = _STRETCHES.with_values("power_output")
        readings = group_by_series(scope.grouped(self.log), spec, KEEP_LATEST_MESSAGE)
        known_hours = with_next_reading(average_by_interval(readings, spec), spec)
        is_last_of_day = ~utc_date("_next.ts").eqNullSafe(utc_date("ts"))
        boundary_rows = checkpoint(
            known_hours.where(
                is_last_of_day | (F.col("_next.ts") > add_steps("ts", 1, HOUR))
            )
        )
        fills = interpolate_gaps(
            boundary_rows, spec, scope.longest_hours * to_micros(HOUR)
        )
        scope.replace(
            self.fills,
            fills.withColumnsRenamed({"ts": "hour_ts", "gap_rows": "gap_hours"}),
        )
        # Update the known hours and coverage index last, because a retried batch uses them to decide what to recompute.
        scope.replace(self.last_known_hours, boundary_rows.where(is_last_of_day))
        self.coverage.revise(scope)

    def _revision(self, incoming: DataFrame) -> RecomputeScope:
        """Return the recompute scope around each changed day that has or had power values.

        Each interval extends to the last known hour of the nearest such day on either side.
        """
        changed_days = (
            with_date(incoming, POWER)
            .groupBy(*TURBINE_DAY_KEY)
            .agg(F.expr("count(power_output) AS new_values"))
        )
        bounds = {
            "start_ts": F.coalesce("ts_before", utc_midnight("first_day")),
            "end_ts": F.coalesce(
                add_steps("ts_after", 1, HOUR), utc_midnight("last_day + 1")
            ),
        }
        lookup_dates = F.explode(
            F.array("power_before", DATE_COL, "power_after")
        ).alias(DATE_COL)
        known_hours = read_turbine_days(
            self.last_known_hours,
            self.coverage.around(changed_days).select("turbine_id", lookup_dates),
        )
        days = build_turbine_calendars(known_hours, changed_days).where(
            "is_stored OR new_values > 0"
        )
        intervals = (
            days.neighbours("ts")
            .aggregate(_CALENDAR_ENDS)
            .where("is_changing")
            .with_columns(bounds)
        )
        return RecomputeScope(merge_periods(intervals, TURBINES.keys))


class ReportingPeriods(StreamJob):
    """Sessionizes each turbine's readings into reporting `periods`, split by gaps of more than 90 minutes."""

    message_columns = KEY_COLUMNS

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.periods = self.table("periods", PERIODS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming, metrics = checkpoint_with(
            bucket_into_periods(
                drop_null_keys(batch, TURBINES), TURBINES, REPORTING_PAUSE
            ),
            first_day=F.date_sub(utc_date("min(start_ts)"), 1).cast("string"),
        )
        if metrics["first_day"] is None:
            return
        existing = self._within_reach(incoming, metrics["first_day"])
        merged = merge_periods(
            incoming.unionByName(existing), TURBINES.keys, REPORTING_PAUSE
        )
        deltas = merged.withColumn("change", F.lit(1)).unionByName(
            existing.withColumn("change", F.lit(-1))
        )
        changes = Lookup.of(
            deltas.groupBy(*PERIODS.columns)
            .agg(F.expr("sum(change) AS change"))
            .where("change != 0"),
            PERIODS.columns,
            days=collect_day_partitions(self.periods.partition),
        )
        if days := changes.metrics["days"]:
            inserts = changes.rows.where("change > 0").drop("change")
            self.periods.overwrite(
                changes.join(self.periods.read(days), "anti").unionByName(inserts),
                covering=days,
            )

    def _within_reach(self, incoming: DataFrame, first_day: str) -> DataFrame:
        """Return stored periods that may merge with the incoming ones. Partitions before `first_day` are pruned."""
        bounds = incoming.groupBy("turbine_id").agg(
            add_steps("min(start_ts)", -1, REPORTING_PAUSE).alias("earliest"),
            add_steps("max(end_ts)", 1, REPORTING_PAUSE).alias("latest"),
        )
        existing = self.periods.read(self.periods.partitions(first_day)).join(
            bounds, "turbine_id"
        )
        return checkpoint(
            existing.where("end_ts >= earliest AND start_ts <= latest").select(
                *PERIODS.columns
            )
        )
