"""Two-way fixed effects model of wind speed (hourly level plus turbine offset), fitted by alternating means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsquality.functions.names import as_aliased_columns
from tsquality.functions.time import HOUR, step_number
from tsquality.operators.grid import average_by_interval
from tsquality.operators.joins import Lookup
from tsquality.series import TURBINES
from tsquality.workspace import materialize

WIND_SPEC = TURBINES.with_values("wind_speed")

_LEVEL_AGGREGATES = {"level": "avg(wind_speed - speed_offset)", "turbines": "count(*)"}
_OFFSET_AGGREGATES = {
    "cell_count": "count(*)",
    "speed_offset": "avg(wind_speed - level)",
    "residual_rms": "stddev_pop(wind_speed - level)",
}


def fit_offsets(readings: DataFrame, sweeps: int = 10) -> DataFrame:
    """Return each turbine's `cell_count`, fitted `speed_offset` and `residual_rms`.

    A cell is a turbine's mean speed in one clock hour. Offsets start at 0. Each sweep sets every hour's
    level to the mean of cell minus offset, and then every offset to the mean of cell minus level.
    Each step is one pre-aggregated pass over the materialized cells, joined to the other step's result.
    """
    if sweeps < 1:
        raise ValueError(f"at least one sweep is needed, not {sweeps}")
    hourly = average_by_interval(readings, WIND_SPEC).rows
    cells = materialize(
        hourly.select("turbine_id", step_number("ts", HOUR).alias("hour"), "wind_speed")
    )
    with_offsets = cells.withColumn("speed_offset", F.lit(0.0))
    for _ in range(sweeps):
        levels = Lookup.of(
            with_offsets.groupBy("hour").agg(*as_aliased_columns(_LEVEL_AGGREGATES)),
            ["hour"],
            largest="max(turbines)",
        )
        fitted = (
            levels.join(cells, largest=levels.metrics["largest"])
            .groupBy("turbine_id")
            .agg(*as_aliased_columns(_OFFSET_AGGREGATES))
        )
        offsets = Lookup.of(fitted, ["turbine_id"], largest="max(cell_count)")
        with_offsets = offsets.join(cells, largest=offsets.metrics["largest"])
    return offsets.rows
