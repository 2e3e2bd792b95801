"""Predict power from wind speed with a linear regression per turbine and 1 m/s speed bin."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsquality.models.holdout import Predictions
from tsquality.operators.joins import Lookup

# Shrinks a turbine's slope towards the fleet's. The prior weighs about as much as six readings spread over the bin.
_PRIOR_SPREAD = 0.5


def predict_power(readings: DataFrame, test_start: Column) -> Predictions:
    """Train on the readings before `test_start` and add `predicted_power` to the remaining ones with a wind speed.

    If a turbine has no training data in a bin, fall back to the fleet's regression, then to the fleet's mean.
    The baseline is the bin's mean. Both errors are mean absolute errors.
    """
    binned = readings.where("wind_speed IS NOT NULL").selectExpr(
        "*", "floor(wind_speed) AS speed_bin"
    )
    train_df = binned.where(F.col("ts") < test_start).where("power_output IS NOT NULL")
    turbine_stats = Lookup.of(
        train_df.groupBy("turbine_id", "speed_bin").agg(
            F.expr("count(*) AS readings"),
            F.expr("avg(wind_speed) AS own_speed"),
            F.expr("avg(power_output) AS own_power"),
            F.expr("var_pop(wind_speed) * count(*) AS spread"),
            F.expr("covar_pop(wind_speed, power_output) * count(*) AS joint_spread"),
        ),
        ["turbine_id", "speed_bin"],
        mean_power=F.expr("sum(readings * own_power) / sum(readings)"),
    )
    fleet_stats = Lookup.of(
        turbine_stats.rows.groupBy("speed_bin").agg(
            F.expr("sum(readings * own_speed) / sum(readings) AS fleet_speed"),
            F.expr("sum(readings * own_power) / sum(readings) AS fleet_power"),
            F.expr(
                f"sum(joint_spread) / (sum(spread) + {_PRIOR_SPREAD}D) AS fleet_slope"
            ),
        ),
        ["speed_bin"],
    )
    turbine_slope = (
        f"(joint_spread + {_PRIOR_SPREAD}D * fleet_slope) / (spread + {_PRIOR_SPREAD}D)"
    )
    turbine_prediction = F.expr(
        f"own_power + {turbine_slope} * (wind_speed - own_speed)"
    )
    fleet_prediction = F.expr("fleet_power + fleet_slope * (wind_speed - fleet_speed)")
    global_mean = F.lit(turbine_stats.metrics["mean_power"])
    test_df = fleet_stats.join(
        turbine_stats.join(binned.where(F.col("ts") >= test_start), "left"), "left"
    ).select(
        *readings.columns,
        F.coalesce(turbine_prediction, fleet_prediction, global_mean).alias(
            "predicted_power"
        ),
        F.coalesce("own_power", "fleet_power", global_mean).alias("bin_mean"),
    )
    predictions = Predictions.scored(
        test_df,
        "mean absolute error of power from wind speed",
        "avg(abs(predicted_power - power_output))",
        "avg(abs(bin_mean - power_output))",
    )
    return replace(predictions, rows=predictions.rows.drop("bin_mean"))
