"""Bivariate outlier scores for wind speed and power values that are plausible individually but not jointly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsquality.operators.joins import Lookup
from tsquality.operators.summary import sample_stddev

# Above this squared correlation the measures are collinear and the Mahalanobis distance is meaningless.
_COLLINEARITY_THRESHOLD = 0.999999


def compute_mahalanobis_scores(readings: DataFrame) -> DataFrame:
    """Return readings that have both measures, with `score`: the squared Mahalanobis distance from the turbine's mean.

    The score is null for a turbine with fewer than three such readings, a constant measure, or collinear measures.
    """
    complete_readings = readings.where(
        "wind_speed IS NOT NULL AND power_output IS NOT NULL"
    )
    turbine_stats = (
        complete_readings.groupBy("turbine_id")
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr("avg(wind_speed) AS speed_mean"),
            F.expr("avg(power_output) AS power_mean"),
            sample_stddev("wind_speed").alias("speed_deviation"),
            sample_stddev("power_output").alias("power_deviation"),
            F.expr("covar_samp(wind_speed, power_output) AS covariance"),
        )
        .selectExpr(
            "*", "try_divide(covariance, speed_deviation * power_deviation) AS r"
        )
        .where(f"pairs >= 3 AND r * r <= {_COLLINEARITY_THRESHOLD}D")
        .drop("pairs", "covariance")
    )
    return (
        Lookup.of(turbine_stats, ["turbine_id"])
        .join(complete_readings, "left")
        .selectExpr("*", "(wind_speed - speed_mean) / speed_deviation AS x")
        .selectExpr("*", "(power_output - power_mean) / power_deviation AS y")
        .selectExpr(
            *readings.columns,
            "x * x + (y - r * x) * (y - r * x) / (1 - r * r) AS score",
        )
    )
