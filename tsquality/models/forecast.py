"""One-hour-ahead power forecast: the previous hour's value plus a linear model of the change.

Power reverts to a turbine's historical mean, and a sudden change tends to partly reverse. One pair
of coefficients for these two effects is fitted to the whole fleet by least squares.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsquality.functions.time import HOUR, add_steps
from tsquality.models.holdout import Predictions
from tsquality.operators.grid import average_by_interval
from tsquality.series import POWER
from tsquality.workspace import materialize, observed

_FEATURES = ("above_usual", "last_change")

# F-statistic threshold. The weights are zero at or below it, and shrunk towards zero above it.
_SIGNIFICANCE = 10


def forecast_next_hour(readings: DataFrame, test_start: Column) -> Predictions:
    """Train on the hours before `test_start` and forecast each remaining hour whose previous hour has data.

    A forecast uses only earlier hours. The baseline is persistence (the previous hour's value).
    Both errors are root mean squared errors.
    """
    terms = [*_FEATURES, "change"]
    examples, training_stats = observed(
        _build_examples(readings).withColumn(
            "is_training", F.col("hour_ts") < test_start
        ),
        count="count_if(is_training)",
        products=F.array(
            *(
                F.expr(f"sum(if(is_training, {a} * {b}, 0))")
                for a in terms
                for b in terms
            )
        ),
    )
    test_df = materialize(examples.where("NOT is_training"))
    weights = _fit_weights(**training_stats.get)
    expected_change = " + ".join(
        f"{weight!r}D * {name}" for weight, name in zip(weights, _FEATURES)
    )
    forecast = f"previous_power + {expected_change} AS predicted_power"
    return Predictions.scored(
        test_df.selectExpr(
            "turbine_id", "hour_ts", "actual_power", "previous_power", forecast
        ),
        "root mean squared error of power one hour ahead",
        "sqrt(avg(pow(predicted_power - actual_power, 2)))",
        "sqrt(avg(pow(previous_power - actual_power, 2)))",
    )


def _build_examples(readings: DataFrame) -> DataFrame:
    """Build the target `change` and features for each hour whose previous hour has data, without lookahead."""
    is_consecutive = add_steps("ts_before", 1, HOUR) == F.col("ts")
    hourly = (
        average_by_interval(readings, POWER)
        .sum_before({"power_so_far": "power_output", "hours_so_far": "1"})
        .neighbours("ts", "power_output")
        .with_columns(
            {"previous_power": F.when(is_consecutive, F.col("power_output_before"))}
        )
        .with_columns({"change": "coalesce(power_output - previous_power, 0)"})
        .neighbours("change")
    )
    return hourly.rows.where("previous_power IS NOT NULL").selectExpr(
        "turbine_id",
        "ts AS hour_ts",
        "power_output AS actual_power",
        "previous_power",
        "change",
        "previous_power - power_so_far / hours_so_far AS above_usual",
        "change_before AS last_change",
    )


def _fit_weights(count: int, products: list[float]) -> list[float]:
    """Solve the normal equations, shrinking the weights towards 0 (the baseline) when evidence is weak."""
    num_features = len(_FEATURES)
    if count <= _SIGNIFICANCE * num_features or not np.isfinite(products).all():
        return [0.0] * num_features
    gram = np.reshape(products, (num_features + 1, num_features + 1))
    weights = np.linalg.lstsq(
        gram[:num_features, :num_features],
        gram[:num_features, num_features],
        rcond=None,
    )[0]
    explained = weights @ gram[:num_features, num_features]
    explained_by_chance = (
        num_features
        * (gram[num_features, num_features] - explained)
        / (count - num_features)
    )
    if explained <= _SIGNIFICANCE * explained_by_chance:
        return [0.0] * num_features
    return (weights * (1 - _SIGNIFICANCE * explained_by_chance / explained)).tolist()
