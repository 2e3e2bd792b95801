"""Queries that incrementally load a snapshot's deliveries into working copies of its two tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsquality.functions.names import as_aliased_columns
from tsquality.functions.time import utc_date, week_start
from tsquality.jobs.ingest import NewReadings, ingest
from tsquality.jobs.ledger import LINE_COUNTS, Ledger
from tsquality.jobs.load import Batch, Load, LoadSettings, clean_new
from tsquality.operators.incremental import compute_watermarks
from tsquality.plans.inputs import copy_store, create_delivery_folder, create_quarantine
from tsquality.series import TURBINES
from tsquality.sources.csv_feed import unpack_by_id, unpack_deliveries
from tsquality.sources.snapshot import read_table
from tsquality.sources.store import TurbineStore
from tsquality.workspace import run_concurrently, generate_unique_path


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new CSV readings: align to an hourly grid, remove outliers, interpolate, summarise, flag and write.

    Returns the appended rows before they are rounded for storage.
    """
    return _build_load_on_copies(spark, data_dir).run().series


def incremental_load_keep_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load with outliers retained, so they contribute to interpolation, summaries and anomaly flags."""
    return (
        _build_load_on_copies(spark, data_dir, LoadSettings(outliers="keep"))
        .run()
        .series
    )


def incremental_load_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load seeded with each turbine's latest stored row, which also fills gaps between batches."""
    return (
        _build_load_on_copies(spark, data_dir, LoadSettings(with_history=True))
        .run()
        .series
    )


def incremental_load_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load and return its daily power summaries before they are rounded for storage."""
    return _build_load_on_copies(spark, data_dir).run().summaries


def ingest_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion only, returning the uncleaned, well-formed rows newer than their turbine's watermark."""
    return _ingest(spark, data_dir, require_key=False).rows


def clean_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and clean new readings into a complete hourly series without modifying any table."""
    cleaned_df, _ = clean_new(_ingest(spark, data_dir, require_key=True))
    return cleaned_df


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create both tables, load all deliveries, and report the time range and row counts per turbine."""
    store = TurbineStore.at(
        spark,
        generate_unique_path(spark, "series"),
        generate_unique_path(spark, "summaries"),
    )
    deliveries_df = read_table(spark, data_dir, "feed_files")
    source_dir, _ = run_concurrently(
        spark, lambda: create_delivery_folder(deliveries_df), store.create
    )
    Load(source_dir, store, create_quarantine(spark)).run()
    stats_df = store.row_counts(
        ["turbine_id"],
        first_ts="min(ts)",
        last_ts="max(ts)",
        anomaly_rows="count_if(is_anomaly)",
    )
    return stats_df.select(
        "turbine_id", "first_ts", "last_ts", "hour_rows", "summary_rows", "anomaly_rows"
    )


def load_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load between its two writes, rerun it, and count both tables' rows per turbine and day."""
    load = _build_load_on_copies(spark, data_dir)
    load.write_summaries(load.next_batch())
    load.run()
    return load.store.row_counts(["turbine_id", "stat_date"], last_ts="max(ts)")


def load_reruns(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Run the load repeatedly on an unchanged folder and report the rows ingested and appended per run.

    An off-grid reading after a turbine's last grid timestamp is still treated as new by the next run.
    """
    load = _build_load_with_ledger(spark, data_dir)
    unpack_deliveries(read_table(spark, data_dir, "feed_files"), load.source)
    reports = []
    for run_number in range(1, runs + 1):
        batch = load.run()
        reports.append(
            batch.new_rows.selectExpr(
                f"{run_number} AS run_no",
                f"'{batch.report.status}' AS status",
                "count(*) AS new_lines",
                "count(DISTINCT turbine_id) AS turbines",
                f"{batch.report.series_rows}L AS appended_rows",
                f"{load.store.series.read().count()}L AS table_rows",
            )
        )
    return reduce(DataFrame.union, reports)


def scheduled_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load at the end of each week in which files arrived, and report batch statistics per turbine.

    This schedule drops late readings that arrive after newer ones have been stored.
    """
    deliveries_df = read_table(spark, data_dir, "feed_files").withColumn(
        "week", week_start(utc_date("arrived_at"))
    )
    # With no deliveries, run once on an empty folder to produce an empty report.
    weeks = sorted(
        row.week for row in deliveries_df.select("week").distinct().collect()
    ) or [None]
    load = _build_load_with_ledger(spark, data_dir)
    reports = []
    for week in weeks:
        unpack_deliveries(deliveries_df.where(F.col("week") == week), load.source)
        reports.append(
            _batch_stats_per_turbine(load.run()).select(
                F.lit(week).cast("date").alias("week_start"), "*"
            )
        )
    return reduce(DataFrame.union, reports)


def delivery_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load and report each file's line counts by status and whether later loads can skip it."""
    deliveries_df = read_table(spark, data_dir, "feed_files")
    load = _build_load_with_ledger(spark, data_dir)
    file_id = unpack_by_id(deliveries_df, load.source)
    load.run()
    return load.ledger.accounts.read().select(file_id, *LINE_COUNTS, "settled")


def _build_load_on_copies(
    spark: SparkSession, data_dir: str, settings: LoadSettings = LoadSettings()
) -> Load:
    """Build a load that reads a folder of the snapshot's deliveries and writes to copies of its tables."""
    deliveries_df = read_table(spark, data_dir, "feed_files")
    store, source_dir = run_concurrently(
        spark,
        lambda: copy_store(spark, data_dir),
        lambda: create_delivery_folder(deliveries_df),
    )
    return Load(source_dir, store, create_quarantine(spark), settings)


def _build_load_with_ledger(spark: SparkSession, data_dir: str) -> Load:
    """Build a load with a new ledger and copies of the snapshot's tables. The caller populates the source folder."""
    source_dir = generate_unique_path(spark, "deliveries")
    ledger = Ledger.at(spark, generate_unique_path(spark, "ledger"))
    return Load(
        source_dir, copy_store(spark, data_dir), create_quarantine(spark), ledger=ledger
    )


def _ingest(spark: SparkSession, data_dir: str, require_key: bool) -> NewReadings:
    source_dir = create_delivery_folder(read_table(spark, data_dir, "feed_files"))
    watermarks = compute_watermarks(
        read_table(spark, data_dir, "stored_readings"), TURBINES
    )
    return ingest(source_dir, watermarks, create_quarantine(spark), require_key)


def _batch_stats_per_turbine(batch: Batch) -> DataFrame:
    combined_df = batch.new_rows.select("turbine_id").unionByName(
        batch.series, allowMissingColumns=True
    )
    count_exprs = {"new_lines": "count_if(ts IS NULL)", "appended_rows": "count(ts)"}
    return combined_df.groupBy("turbine_id").agg(
        *as_aliased_columns(
            {**count_exprs, "first_ts": "min(ts)", "last_ts": "max(ts)"}
        )
    )
