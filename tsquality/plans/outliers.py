"""Interquartile range (IQR) outlier bounds, and checks that one set of bounds suits the whole fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tsquality.functions.numbers import count_true
from tsquality.operators.columns import nullify_non_finite
from tsquality.operators.outliers import (
    estimated_fences,
    exact_fences,
    fences_to_df,
    remove_outliers,
)
from tsquality.plans.inputs import read_message_series
from tsquality.reports import distributions
from tsquality.series import MEASURES
from tsquality.sources.snapshot import read_table
from tsquality.workspace import materialize, write_table


def outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact fleet-wide quartiles and IQR fences for each measure."""
    measures_df = materialize(
        read_message_series(spark, data_dir).rows.select(*MEASURES)
    )
    return fences_to_df(spark, exact_fences(measures_df, MEASURES))


def outlier_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide IQR fences in one pass over the raw messages, within a rank error of 0.05."""
    messages = nullify_non_finite(
        read_table(spark, data_dir, "turbine_readings"), MEASURES
    )
    return fences_to_df(spark, estimated_fences(messages, MEASURES))


def outlier_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set values outside the fleet-wide IQR fences to null and count the removed values per row."""
    readings = materialize(read_message_series(spark, data_dir).rows)
    fences = exact_fences(readings, MEASURES)
    removed_count = count_true(~fence.admits(name) for name, fence in fences.items())
    return remove_outliers(readings.withColumn("removed_values", removed_count), fences)


def outlier_bounds_per_turbine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences per turbine and count outliers under both the per-turbine and fleet-wide fences."""
    readings = materialize(read_message_series(spark, data_dir).rows.drop("ts"))
    return distributions.turbine_fences(readings, exact_fences(readings, MEASURES))


def outlier_bounds_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences and outlier counts, treating each day's readings as a separate batch."""
    return distributions.daily_fences(read_message_series(spark, data_dir).rows)


def distribution_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's Kolmogorov-Smirnov distance from the fleet. Fleet-wide fences assume it is small."""
    return distributions.ks_distance_from_fleet(
        materialize(read_message_series(spark, data_dir).rows.drop("ts"))
    )


def suspected_error_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely logger error codes: extreme outliers that recur far more often than nearby values."""
    readings = materialize(read_message_series(spark, data_dir).rows)
    return distributions.find_recurring_outliers(
        readings, exact_fences(readings, MEASURES)
    )


def quantile_rollup_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and overall power quartiles from one stored digest per day."""
    digests = distributions.daily_digests(
        read_table(spark, data_dir, "turbine_readings")
    )
    return distributions.quartiles_from_digests(write_table(digests, "daily_digests"))
