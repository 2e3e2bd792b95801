"""Run the streaming jobs by replaying a snapshot's messages or files in arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tsquality.functions.names import as_aliased_columns
from tsquality.operators.summary import DATE_COL, with_date
from tsquality.series import TURBINES
from tsquality.sources.snapshot import read_table
from tsquality.streaming.continuous import ContinuousLoad, GapFills, ReportingPeriods
from tsquality.streaming.daily import AnomalyAlerts, DailySummaries
from tsquality.streaming.landing import (
    FileIngest,
    LatestMarks,
    NewestReadings,
    OutlierAlerts,
)
from tsquality.streaming.replay import replay_archive


def stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings newer than the stored data into a cleaned, flagged hourly series, using that data's fences."""
    job_factory = partial(
        ContinuousLoad, stored=read_table(spark, data_dir, "stored_readings")
    )
    return replay_archive(
        job_factory, read_table(spark, data_dir, "turbine_readings")
    ).series.read()


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming CSV file once and count the ingested readings per turbine and day."""
    ingested_df = replay_archive(
        FileIngest, read_table(spark, data_dir, "feed_files"), arrival="arrived_at"
    ).landed.read()
    count_aggs = {"line_count": "count(*)", "power_values": "count(power_output)"}
    time_range_aggs = {"first_ts": "min(ts)", "last_ts": "max(ts)"}
    return (
        with_date(ingested_df, TURBINES)
        .groupBy("turbine_id", DATE_COL)
        .agg(*as_aliased_columns(count_aggs | time_range_aggs))
    )


def stream_latest_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each turbine's high watermark, initialised from the stored series and advanced by the stream."""
    job_factory = partial(
        LatestMarks, stored=read_table(spark, data_dir, "stored_readings")
    )
    return replay_archive(
        job_factory, read_table(spark, data_dir, "turbine_readings")
    ).marks.read()


def stream_upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest reading per turbine and timestamp from a stream with redeliveries and corrections."""
    return replay_archive(
        NewestReadings, read_table(spark, data_dir, "turbine_readings")
    ).readings.read()


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily power statistics per turbine as messages arrive."""
    return replay_archive(
        DailySummaries, read_table(spark, data_dir, "turbine_readings")
    ).results.read()


def stream_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate power for missing hours as soon as the reading after the gap arrives."""
    return replay_archive(
        GapFills, read_table(spark, data_dir, "turbine_readings")
    ).fills.read()


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming value outside the IQR fences of the stored series."""
    job_factory = partial(
        OutlierAlerts, stored=read_table(spark, data_dir, "stored_readings")
    )
    return replay_archive(
        job_factory, read_table(spark, data_dir, "turbine_readings")
    ).alerts.read()


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous readings per turbine and day, updating the results as that day's data arrives."""
    return replay_archive(
        AnomalyAlerts, read_table(spark, data_dir, "turbine_readings")
    ).results.read()


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each turbine's readings into reporting sessions separated by outages."""
    return replay_archive(
        ReportingPeriods, read_table(spark, data_dir, "turbine_readings")
    ).periods.read()
