"""Wind sensor drift: the trend over time in the speed reported at the same power output."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsquality.functions.numbers import TOLERANCE
from tsquality.functions.time import utc_date
from tsquality.operators.keys import Readings, group_by_series
from tsquality.operators.quantiles import percentile, rank_values
from tsquality.series import WIND_AND_POWER

_BINS_PER_MW = 10


def estimate_wind_drift(readings: Readings) -> DataFrame:
    """Return `day_count` and the wind sensor's `drift_per_day` in m/s for each turbine that produced power.

    A reading's residual is its speed minus the turbine's median speed in the same 0.1 MW power bin.
    The drift is the least-squares slope of the daily median residuals, or null with only one day of data.
    Both medians share one shuffle by turbine.
    """
    turbines = (
        group_by_series(readings, WIND_AND_POWER)
        .where(f"wind_speed IS NOT NULL AND power_output > {TOLERANCE}")
        .transform(lambda df: df.repartition("turbine_id"), hot_step=lambda df: df)
        .with_columns(
            {"power_bin": f"floor({_BINS_PER_MW} * power_output + {TOLERANCE})"}
        )
    )
    residuals = (
        turbines.subdivide(["power_bin"], ["wind_speed", "ts"])
        .numbered("slower")
        .aggregate({"readings": "count(*)"})
        .aggregate(
            {"usual_speed": "max(if(slower = (readings - 1) div 2, wind_speed, NULL))"}
        )
        .with_columns(
            {"value": "wind_speed - usual_speed", "day": F.unix_date(utc_date("ts"))}
        )
    )
    ranked = rank_values(
        replace(residuals, keys=turbines.keys).subdivide(["day"], ["value"])
    )
    daily_medians = ranked.rows.groupBy("turbine_id", "day").agg(
        percentile(50).alias("level")
    )
    slope = F.expr("regr_slope(level, day) AS drift_per_day")
    return daily_medians.groupBy("turbine_id").agg(
        F.expr("count(*) AS day_count"), slope
    )
