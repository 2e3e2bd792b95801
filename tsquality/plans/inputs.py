"""Input readers and setup helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tsquality.jobs.ingest import Quarantine
from tsquality.operators.cleaning import CleanedSeries, clean_series
from tsquality.operators.groups import Groups
from tsquality.operators.keys import drop_null_keys
from tsquality.operators.outliers import FenceFinder, exact_fences, remove_outliers
from tsquality.series import TURBINES, SeriesSpec
from tsquality.sources.csv_feed import unpack_deliveries
from tsquality.sources.layouts import SERIES_LAYOUT, SUMMARIES_LAYOUT, TableLayout
from tsquality.sources.messages import KEEP_LATEST_MESSAGE, group_latest_by_turbine
from tsquality.sources.parquet_table import ParquetTable
from tsquality.sources.snapshot import read_table
from tsquality.sources.store import TurbineStore
from tsquality.workspace import run_concurrently, materialize, generate_unique_path


def read_keyed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read messages with a non-null turbine ID and timestamp, including duplicates."""
    return drop_null_keys(read_table(spark, data_dir, "turbine_readings"), TURBINES)


def read_message_series(
    spark: SparkSession, data_dir: str, spec: SeriesSpec = TURBINES
) -> Groups:
    """Read the finite values of the latest message per turbine and timestamp, grouped by turbine."""
    return group_latest_by_turbine(
        read_table(spark, data_dir, "turbine_readings"), spec
    )


def read_cleaned_messages(
    spark: SparkSession,
    data_dir: str,
    spec: SeriesSpec = TURBINES,
    compute_fences: FenceFinder = exact_fences,
) -> CleanedSeries:
    """Read the latest message per key and apply the cleaning pipeline."""
    return clean_series(
        read_table(spark, data_dir, "turbine_readings"),
        spec,
        KEEP_LATEST_MESSAGE,
        compute_fences,
    )


def read_readings_without_outliers(
    spark: SparkSession, data_dir: str, spec: SeriesSpec
) -> DataFrame:
    """Read deduplicated readings at their original timestamps, nulling values outside the fleet-wide IQR fences."""
    return nullify_outliers(read_message_series(spark, data_dir, spec), spec)


def nullify_outliers(series: Groups, spec: SeriesSpec) -> DataFrame:
    """Return the rows with outliers set to null, using IQR fences computed across all series."""
    readings_df = materialize(series.rows)
    return remove_outliers(readings_df, exact_fences(readings_df, spec.values))


def nullify_outliers_grouped(series: Groups, spec: SeriesSpec) -> Groups:
    """Like `nullify_outliers`, but keep the rows grouped for further per-series processing."""
    materialized = series.stored()
    fences = exact_fences(materialized.rows, spec.values)
    return materialized.transform(lambda df: remove_outliers(df, fences))


def create_delivery_folder(deliveries_df: DataFrame) -> str:
    """Write the deliveries as CSV files to a new folder and return its path."""
    delivery_dir = generate_unique_path(deliveries_df.sparkSession, "deliveries")
    unpack_deliveries(deliveries_df, delivery_dir)
    return delivery_dir


def create_quarantine(spark: SparkSession) -> Quarantine:
    """Create an empty quarantine in the shared workspace."""
    return Quarantine.at(spark, generate_unique_path(spark, "quarantine"))


def copy_series_table(spark: SparkSession, data_dir: str) -> ParquetTable:
    """Create a working copy of the series table."""
    return _create_working_copy(spark, data_dir, "stored_readings", SERIES_LAYOUT)


def copy_summaries_table(spark: SparkSession, data_dir: str) -> ParquetTable:
    """Create a working copy of the summaries table."""
    return _create_working_copy(spark, data_dir, "stored_summaries", SUMMARIES_LAYOUT)


def copy_store(spark: SparkSession, data_dir: str) -> TurbineStore:
    """Create a store backed by working copies of the series and summaries tables."""
    copies = run_concurrently(
        spark,
        lambda: copy_series_table(spark, data_dir),
        lambda: copy_summaries_table(spark, data_dir),
    )
    return TurbineStore(*copies)


def _create_working_copy(
    spark: SparkSession, data_dir: str, table_name: str, layout: TableLayout
) -> ParquetTable:
    table = ParquetTable(spark, generate_unique_path(spark, table_name), layout)
    table.append(read_table(spark, data_dir, table_name), rebalance=False)
    return table
