"""Power and wind statistics, per turbine and for the fleet."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsquality.functions.names import as_aliased_columns
from tsquality.functions.numbers import TOLERANCE
from tsquality.functions.time import (
    DAY,
    HOUR,
    floor_time,
    previous_microsecond_sql,
    to_micros,
    micros_between,
    step_number,
    step_start,
    utc_date,
    week_start,
)
from tsquality.operators.cleaning import CleanedSeries
from tsquality.operators.columns import nullify_non_finite
from tsquality.operators.fill import straight_line, with_next_reading
from tsquality.operators.grid import repeat_rows, average_by_interval
from tsquality.operators.joins import Lookup
from tsquality.operators.keys import Readings, group_by_series
from tsquality.operators.quantiles import percentile, rank_values
from tsquality.operators.summary import (
    DATE_COL,
    sample_stddev,
    statistic_names,
    summary_aggregates,
    with_date,
)
from tsquality.series import POWER, TURBINES, WIND_AND_POWER
from tsquality.workspace import checkpoint, materialize

# Wind speeds are grouped in bins of 0.5 m/s. A turbine should be running at or above the minimum speed, in m/s.
_SPEED_BIN = "floor(2 * wind_speed)"
MIN_OPERATING_WIND_SPEED = 4.0

_MAX_MEASURED_INTERVAL = timedelta(minutes=90)


def roll_up_power(series: DataFrame) -> DataFrame:
    """Compute power statistics per `grain` ('turbine_week', 'turbine', 'fleet_week' and 'fleet') in one shuffle."""
    values = nullify_non_finite(series, ["power_output"]).where(
        "power_output IS NOT NULL"
    )
    grain = (
        "array('turbine_week', 'turbine', 'fleet_week', 'fleet')[int(grouping_id())]"
    )
    return (
        values.withColumn("week_start", week_start(utc_date("ts")))
        .cube("turbine_id", "week_start")
        .agg(
            *as_aliased_columns({"grain": grain, "value_count": "count(*)"}),
            *summary_aggregates("power_output"),
        )
        .select(
            "grain",
            "turbine_id",
            "week_start",
            "value_count",
            *statistic_names("power_output"),
        )
    )


def aggregate_fleet_hourly(cleaned: CleanedSeries) -> DataFrame:
    """Count turbines with a cleaned power value and sum their power per clock hour, overall and for imputed values."""
    power_rows = cleaned.with_origins().where("power_output IS NOT NULL")
    aggregates = {
        "turbines": "count(*)",
        "total_power": "sum(power_output)",
        "filled_turbines": "count_if(power_output_origin != 'observed')",
        "filled_power": "sum(if(power_output_origin != 'observed', power_output, 0))",
    }
    return power_rows.groupBy(floor_time("ts", HOUR).alias("hour_ts")).agg(
        *as_aliased_columns(aggregates)
    )


def power_curves(readings: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of power per turbine and `speed_bin`, plus the fleet mean per bin."""
    binned = readings.where("power_output IS NOT NULL AND wind_speed >= 0").withColumn(
        "speed_bin", F.expr(_SPEED_BIN)
    )
    aggregates = {
        "reading_count": "count(*)",
        "avg_power_output": "avg(power_output)",
        "stddev_power_output": sample_stddev("power_output"),
    }
    bin_stats = checkpoint(
        binned.groupBy("turbine_id", "speed_bin").agg(*as_aliased_columns(aggregates))
    )
    fleet_mean = F.expr(
        "sum(reading_count * avg_power_output) / sum(reading_count) AS fleet_avg_power"
    )
    fleet_lookup = Lookup.of(
        bin_stats.groupBy("speed_bin").agg(fleet_mean), ["speed_bin"]
    )
    return fleet_lookup.join(bin_stats).select(*bin_stats.columns, "fleet_avg_power")


def wind_roses(readings: Readings) -> DataFrame:
    """Compute reading count, share and median speed per turbine and 30-degree `sector` (0 is centred on north)."""
    sectors = (
        group_by_series(readings, TURBINES)
        .where("wind_direction BETWEEN 0 AND 360 AND wind_speed >= 0")
        .with_columns(
            {
                "sector": "int(floor((wind_direction + 15) / 30) % 12)",
                "value": "wind_speed",
            }
        )
        .subdivide(["sector"], ["value"])
    )
    aggregates = {"reading_count": "sum(copies)", "median_speed": percentile(50)}
    sector_stats = (
        rank_values(sectors)
        .rows.groupBy("turbine_id", "sector")
        .agg(*as_aliased_columns(aggregates))
    )
    share = F.col("reading_count") / F.sum("reading_count").over(
        Window.partitionBy("turbine_id")
    )
    return sector_stats.select(
        "turbine_id", "sector", "reading_count", share.alias("share"), "median_speed"
    )


def daily_energy(readings: Readings) -> DataFrame:
    """Integrate power with the trapezoidal rule to get `energy_mwh` and `covered_hours` per turbine and day.

    `bridged_hours` and `bridged_mwh` are the portions interpolated across gaps longer than 90 minutes.
    Nothing is extrapolated, and negative power reduces the total.
    """
    intervals = with_next_reading(
        group_by_series(readings, POWER).where("power_output IS NOT NULL"), POWER
    )
    first_day = step_number("ts", DAY)
    last_day = step_number(previous_microsecond_sql("_next.ts"), DAY)
    day_segments = repeat_rows(
        intervals.withColumn("first_day", first_day), last_day - first_day + 1, "later"
    ).withColumns(
        {
            "opens": F.greatest("ts", step_start("first_day + later", DAY)),
            "closes": F.least("_next.ts", step_start("first_day + later + 1", DAY)),
        }
    )
    interval_micros = micros_between("ts", "_next.ts")
    segment_micros = micros_between("opens", "closes")
    midpoint_micros = micros_between("ts", "opens") + segment_micros / 2
    hours = segment_micros / to_micros(HOUR)
    energy = hours * straight_line(
        F.col("power_output"),
        F.col("_next.power_output"),
        midpoint_micros,
        interval_micros,
    )
    is_gap = (interval_micros > to_micros(_MAX_MEASURED_INTERVAL)).cast("int")
    aggregates = {
        "covered_hours": F.sum(segment_micros) / to_micros(HOUR),
        "energy_mwh": F.sum(energy),
        "bridged_hours": F.sum(segment_micros * is_gap) / to_micros(HOUR),
        "bridged_mwh": F.sum(energy * is_gap),
    }
    return day_segments.groupBy("turbine_id", utc_date("opens").alias(DATE_COL)).agg(
        *as_aliased_columns(aggregates)
    )


def find_standstill_days(
    readings: Readings, min_wind_speed: float = MIN_OPERATING_WIND_SPEED
) -> DataFrame:
    """Find turbine-days with hours of sufficient wind but no power, and estimate their `lost_energy` in MWh.

    Readings are averaged per clock hour, regardless of their timing within it; hours without readings are
    ignored. Each standstill hour loses the mean output of running turbines in the same wind speed bin.
    """
    hourly_means = average_by_interval(readings, WIND_AND_POWER).rows.withColumn(
        "wind_speed", F.col("wind_speed") + TOLERANCE
    )
    windy_hours = hourly_means.where(
        (F.col("wind_speed") >= min_wind_speed) & F.isnotnull("power_output")
    )
    flagged = materialize(
        windy_hours.selectExpr(
            "*", f"{_SPEED_BIN} AS speed_bin", f"power_output <= {TOLERANCE} AS stands"
        )
    )
    expected = (
        flagged.where("NOT stands")
        .groupBy("speed_bin")
        .agg(F.expr("avg(power_output) AS expected_power"))
    )
    aggregates = {
        "windy_hours": "count(*)",
        "standstill_hours": "count_if(stands)",
        "lost_energy": "coalesce(sum(if(stands, expected_power, 0)), 0)",
    }
    joined = with_date(
        Lookup.of(expected, ["speed_bin"]).join(flagged, "left"), TURBINES
    )
    return (
        joined.groupBy("turbine_id", DATE_COL)
        .agg(*as_aliased_columns(aggregates))
        .where("standstill_hours > 0")
    )
