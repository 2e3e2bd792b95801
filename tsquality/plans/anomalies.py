"""Anomaly detection queries that compare turbine power with daily, rolling and fleet-wide baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tsquality.operators.anomalies import (
    AnomalyRule,
    sigma_clip_by_day,
    flag_rolling_anomalies,
    flag_daily_anomalies,
)
from tsquality.plans.inputs import (
    read_cleaned_messages,
    read_keyed_messages,
    read_readings_without_outliers,
)
from tsquality.reports.anomalies import (
    compare_days_with_fleet,
    find_anomaly_episodes,
    flag_two_sided_anomalies,
    rank_turbines_by_week,
)
from tsquality.reports.cleaning import compare_outlier_policies
from tsquality.series import POWER, TURBINES
from tsquality.sources.messages import group_latest_by_turbine_day


def anomaly_flags(
    spark: SparkSession, data_dir: str, rule: AnomalyRule = AnomalyRule()
) -> DataFrame:
    """Flag readings by `rule`: by default, power more than two standard deviations above the turbine's daily mean."""
    spec = TURBINES.with_values(rule.target)
    return flag_daily_anomalies(
        group_latest_by_turbine_day(read_keyed_messages(spark, data_dir), spec),
        spec,
        rule,
    )


def anomaly_flags_two_sided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cleaned hourly power more than two standard deviations above or below its daily mean."""
    return flag_two_sided_anomalies(read_cleaned_messages(spark, data_dir, POWER))


def rolling_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag power anomalies against each turbine's trailing 24-hour window, without requiring a complete day."""
    return flag_rolling_anomalies(
        read_readings_without_outliers(spark, data_dir, POWER), POWER
    )


def sigma_clipped_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five iterations of daily sigma clipping, excluding flagged values each time to detect masked anomalies."""
    return sigma_clip_by_day(
        group_latest_by_turbine_day(read_keyed_messages(spark, data_dir), POWER), POWER
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive anomalous hours of the cleaned series into episodes and report their peak power."""
    return find_anomaly_episodes(read_cleaned_messages(spark, data_dir, POWER))


def top_anomalous_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten turbines with the most anomalous hours each week, as candidates for inspection."""
    return rank_turbines_by_week(read_cleaned_messages(spark, data_dir, POWER))


def outlier_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each turbine's anomaly flags with and without outlier removal before gap filling."""
    return compare_outlier_policies(read_cleaned_messages(spark, data_dir, POWER))


def fleet_peer_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag turbine-days whose mean power is far from the fleet mean, which an intraday check cannot detect."""
    return compare_days_with_fleet(
        read_readings_without_outliers(spark, data_dir, POWER)
    )
