"""Per-turbine and fleet-wide power and wind statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tsquality.operators.columns import nullify_non_finite
from tsquality.operators.joins import Lookup
from tsquality.operators.summary import (
    DATE_COL,
    statistic_names,
    summarise_days,
    with_date,
)
from tsquality.plans.inputs import (
    read_cleaned_messages,
    read_keyed_messages,
    read_message_series,
    read_readings_without_outliers,
)
from tsquality.reports import production
from tsquality.reports.overview import build_overview_reports, publish_reports
from tsquality.series import POWER, TURBINES, WIND_AND_POWER
from tsquality.sources.report_files import read_report
from tsquality.sources.snapshot import read_table
from tsquality.workspace import generate_unique_path


def daily_summary(
    spark: SparkSession, data_dir: str, target: str = "power_output"
) -> DataFrame:
    """Compute the min, max, mean and standard deviation of `target` per turbine and day from the raw messages."""
    return summarise_days(
        nullify_non_finite(read_keyed_messages(spark, data_dir), [target]),
        TURBINES,
        target,
    )


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored power readings by turbine and week, by turbine, by week, and for the whole fleet."""
    return production.roll_up_power(read_table(spark, data_dir, "stored_readings"))


def fleet_hourly_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the fleet's cleaned power per hour and report how much comes from imputed values."""
    return production.aggregate_fleet_hourly(
        read_cleaned_messages(spark, data_dir, POWER)
    )


def power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-turbine and fleet-wide power curves in 0.5 m/s wind speed bins, excluding outliers."""
    return production.power_curves(
        read_readings_without_outliers(spark, data_dir, WIND_AND_POWER)
    )


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and median speed per turbine in each of twelve direction sectors."""
    return production.wind_roses(read_message_series(spark, data_dir))


def standstill_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with turbine downtime despite sufficient wind, and estimate the lost energy."""
    return production.find_standstill_days(
        read_readings_without_outliers(spark, data_dir, WIND_AND_POWER)
    )


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy production per turbine and day, and report how much is interpolated across gaps."""
    return production.daily_energy(
        read_readings_without_outliers(spark, data_dir, POWER)
    )


def ordered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily and hourly CSV reports for the stored series and read them back with line numbers."""
    output_dir = generate_unique_path(spark, "reports")
    reports = build_overview_reports(read_table(spark, data_dir, "stored_readings"))
    publish_reports(reports, output_dir)
    daily_df, hourly_df = (
        read_report(
            spark, f"{output_dir}/{name}", reports[name].rows.schema, line_number_col
        )
        for name, line_number_col in (
            ("daily", "summary_line_no"),
            ("hourly", "line_no"),
        )
    )
    joined_df = Lookup.of(daily_df, ["turbine_id", DATE_COL]).join(
        with_date(hourly_df, TURBINES), "left"
    )
    hourly_cols = ("line_no", "power_output", "is_anomaly")
    return joined_df.select(
        *TURBINES.identity,
        *hourly_cols,
        "summary_line_no",
        *statistic_names("power_output"),
    )
