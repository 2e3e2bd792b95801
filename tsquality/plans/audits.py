"""Data quality audits of raw messages and stored tables for missing, duplicate, late or inconsistent data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tsquality.operators.grid import find_off_grid_rows
from tsquality.operators.incremental import compute_watermarks
from tsquality.operators.keys import find_key_conflicts, require_unique
from tsquality.operators.profile import profile_nulls, require_row_counts_match
from tsquality.operators.runs import silent_hours
from tsquality.plans.inputs import read_keyed_messages, read_message_series
from tsquality.reports import consistency, coverage
from tsquality.series import MEASURES, POWER, TURBINES
from tsquality.sources.messages import get_latest_messages, quarantine_messages
from tsquality.sources.snapshot import read_table
from tsquality.workspace import run_concurrently, materialize_with, generate_unique_path


def latest_per_turbine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's latest stored timestamp, the watermark for the next incremental load."""
    return compute_watermarks(read_table(spark, data_dir, "stored_readings"), TURBINES)


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late readings a load would drop: harmless duplicates, corrections, and data missing from the table."""
    stored_df = read_table(spark, data_dir, "stored_readings")
    return consistency.find_late_readings(
        read_keyed_messages(spark, data_dir), stored_df
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and non-finite values in the raw messages, per column and in total."""
    return profile_nulls(read_table(spark, data_dir, "turbine_readings"))


def key_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find (turbine, timestamp) pairs that would violate the series table's key. Multiple versions indicate a conflict.

    With `strict`, raise `DuplicateKeyError` on any violation instead.
    """
    messages_df = read_keyed_messages(spark, data_dir)
    if strict:
        require_unique(messages_df, TURBINES.identity)
    return find_key_conflicts(messages_df, TURBINES, "reading_id")


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message per turbine and timestamp, quarantining null-key rows and reconciling row counts."""
    messages_df = read_table(spark, data_dir, "turbine_readings")
    latest_df = get_latest_messages(messages_df, "reading_id", *MEASURES)
    latest_df = latest_df.selectExpr(
        "* EXCEPT (row_count)", "row_count - 1 AS dropped_rows"
    )
    (deduplicated_df, counts), quarantined_count, input_count = run_concurrently(
        spark,
        lambda: materialize_with(
            latest_df, kept="count(*)", dropped="coalesce(sum(dropped_rows), 0)"
        ),
        lambda: quarantine_messages(
            messages_df, generate_unique_path(spark, "quarantine")
        )
        .read()
        .count(),
        messages_df.count,
    )
    require_row_counts_match(input_count, quarantined=quarantined_count, **counts)
    return deduplicated_df


def off_grid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measured readings dropped by the hourly grid, each with its preceding grid timestamp."""
    off_grid_df = get_latest_messages(
        find_off_grid_rows(read_keyed_messages(spark, data_dir), TURBINES),
        "reading_id",
        "offset_micros",
    )
    step_ts_sql = "timestamp_micros(unix_micros(ts) - offset_micros) AS step_ts"
    return off_grid_df.selectExpr(
        *TURBINES.identity, "reading_id", step_ts_sql, "offset_micros"
    )


def summary_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily summaries with stored readings, reporting missing, orphaned and stale summaries."""
    readings_df, summaries_df = (
        read_table(spark, data_dir, table)
        for table in ("stored_readings", "stored_summaries")
    )
    return consistency.reconcile_summaries(readings_df, summaries_df)


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's outages: runs of clock hours with no messages."""
    return silent_hours(read_keyed_messages(spark, data_dir), TURBINES)


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported hours, complete hours and the last reading's arrival time per turbine and day."""
    return coverage.compute_daily_completeness(read_keyed_messages(spark, data_dir))


def stopped_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turbines inactive for over a day as of the fleet's latest reading, with their last power output."""
    return coverage.find_inactive_turbines(
        read_message_series(spark, data_dir, POWER).rows
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs where a sensor is stuck at the same non-zero value for six hours or more."""
    return coverage.find_stuck_sensors(read_message_series(spark, data_dir))


def coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct turbines and turbine-hours reported per day, as a cheap pre-load check."""
    return coverage.estimate_coverage(read_keyed_messages(spark, data_dir))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentiles of arrival delay after each day's end, to help choose how long a load waits for late data."""
    return coverage.delay_percentiles(read_keyed_messages(spark, data_dir))
