"""Impute long outages, where linear interpolation is unreliable, from turbines in the same weather group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsquality.functions.time import steps_between
from tsquality.models.weather_groups import WeatherGroups
from tsquality.operators.fill import interpolate_gaps, with_next_reading
from tsquality.series import WIND_AND_POWER
from tsquality.workspace import materialize

LONG_OUTAGE_HOURS = 6


def impute_outages(
    groups: WeatherGroups, long_outage_hours: int = LONG_OUTAGE_HOURS
) -> DataFrame:
    """Return one `estimate` per turbine, clock hour and `measure_name` (wind speed or power) in each long outage.

    An outage is a run of `gap_hours` hours missing the measure between two hours that have it, regardless
    of the other measure. `method` is 'weather_group' when `peers` in the turbine's group reported the
    measure in that hour and its wind speed correlates with theirs (`correlation`); otherwise it is
    'straight_line' (linear interpolation). Estimates stay within the turbine's own observed range.
    """
    return reduce(
        DataFrame.union,
        (
            _impute_measure(groups, measure, long_outage_hours)
            for measure in WIND_AND_POWER.values
        ),
    )


def _impute_measure(
    groups: WeatherGroups, measure: str, long_outage_hours: int
) -> DataFrame:
    spec = WIND_AND_POWER.with_values(measure)
    pairs = with_next_reading(groups.history.series(measure), spec)
    # Materialize only the outage boundaries, so that hot key detection below does not re-sort all hourly rows.
    boundaries = materialize(
        pairs.where(steps_between("ts", "_next.ts", spec.step) > long_outage_hours)
    )
    outages = interpolate_gaps(boundaries, spec)
    prediction = f"{measure}_intercept + {measure}_slope * try_divide({measure}_sum, {measure}_count)"
    return groups.weather.join(groups.members.join(outages, "left"), "left").selectExpr(
        "turbine_id",
        "ts AS hour_ts",
        f"'{measure}' AS measure_name",
        "gap_rows AS gap_hours",
        f"if({prediction} IS NULL, {measure}, least(greatest({prediction}, {measure}_min), {measure}_max)) AS estimate",
        f"coalesce({measure}_count, 0) AS peers",
        "correlation",
        f"if({prediction} IS NULL, 'straight_line', 'weather_group') AS method",
    )
