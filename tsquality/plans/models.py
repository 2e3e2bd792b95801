"""Queries that fit models to the readings within the fleet-wide IQR fences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsquality.models.clusters import cluster_turbines
from tsquality.models.drift import estimate_wind_drift
from tsquality.models.forecast import forecast_next_hour
from tsquality.models.holdout import holdout_start
from tsquality.models.joint_spread import compute_mahalanobis_scores
from tsquality.models.offsets import WIND_SPEC, fit_offsets
from tsquality.models.outages import impute_outages
from tsquality.models.power_model import predict_power
from tsquality.models.weather_groups import learn_weather_groups
from tsquality.operators.groups import Groups
from tsquality.plans.inputs import (
    read_keyed_messages,
    read_readings_without_outliers,
    nullify_outliers_grouped,
)
from tsquality.series import POWER, WIND_AND_POWER
from tsquality.sources.messages import group_latest_by_turbine
from tsquality.sources.snapshot import read_table

_OLDER_THAN_ANY_MESSAGE = -(2**63)


def turbine_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each turbine's constant wind speed offset from the fleet's hourly baseline to detect sensor bias."""
    return fit_offsets(read_readings_without_outliers(spark, data_dir, WIND_SPEC))


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each turbine's wind sensor drift in m/s per day, controlling for power output."""
    return estimate_wind_drift(
        read_readings_without_outliers(spark, data_dir, WIND_AND_POWER)
    )


def power_model_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict power from wind speed for the last seven days, training on the earlier data."""
    readings_df = read_readings_without_outliers(spark, data_dir, WIND_AND_POWER)
    return predict_power(readings_df, holdout_start(readings_df)).rows


def power_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each turbine's power one hour ahead for the last seven days, training on the earlier data."""
    readings_df = read_readings_without_outliers(spark, data_dir, POWER)
    return forecast_next_hour(readings_df, holdout_start(readings_df)).rows


def turbine_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster turbines by power distribution into four peer groups for computing IQR fences."""
    return cluster_turbines(read_readings_without_outliers(spark, data_dir, POWER))


def multivariate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Mahalanobis anomaly score for each wind speed and power pair, relative to its turbine."""
    return compute_mahalanobis_scores(
        read_readings_without_outliers(spark, data_dir, WIND_AND_POWER)
    )


def weather_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group turbines with correlated wind speeds and report each turbine's correlation with its peers.

    A turbine without peers forms its own group, with zero shared hours and a null correlation.
    """
    readings = _read_full_history(spark, data_dir)
    assignments_df = learn_weather_groups(readings).turbines
    return (
        readings.rows.select("turbine_id")
        .distinct()
        .join(assignments_df, "turbine_id", "left")
        .selectExpr(
            "turbine_id",
            "coalesce(weather_group, turbine_id) AS weather_group",
            "coalesce(shared_hours, 0) AS shared_hours",
            "correlation",
        )
    )


def long_gap_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute wind speed and power for outages of six hours or more from turbines in the same weather group."""
    return impute_outages(learn_weather_groups(_read_full_history(spark, data_dir)))


def _read_full_history(spark: SparkSession, data_dir: str) -> Groups:
    """Union stored rows with messages and nullify outliers. A message supersedes a stored row with the same key."""
    stored_df = read_table(spark, data_dir, "stored_readings").withColumn(
        "reading_id", F.lit(_OLDER_THAN_ANY_MESSAGE)
    )
    history_df = read_keyed_messages(spark, data_dir).unionByName(
        stored_df, allowMissingColumns=True
    )
    return nullify_outliers_grouped(
        group_latest_by_turbine(history_df, WIND_AND_POWER), WIND_AND_POWER
    )
