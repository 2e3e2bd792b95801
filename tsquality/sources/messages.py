"""Typed messages: individual readings that are assigned an ID on receipt and may be redelivered or corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tsquality.operators.columns import nullify_non_finite, stored_values
from tsquality.operators.groups import Groups
from tsquality.operators.keys import (
    group_by_series_day,
    group_by_series,
    drop_null_keys,
    merge_duplicates,
    keep_latest,
    find_null_key_rows,
)
from tsquality.series import MEASURES, TURBINES, SeriesSpec
from tsquality.sources.layouts import TableLayout, to_ddl_schema
from tsquality.sources.parquet_table import ParquetTable

MESSAGE_COLUMNS = {
    "reading_id": "bigint",
    "ts": "timestamp",
    "turbine_id": "bigint",
    **dict.fromkeys(MEASURES, "double"),
    "received_at": "timestamp",
}

# A redelivered message keeps its original `received_at`, so deduplication only scans that day's partition.
REJECTED_MESSAGES_LAYOUT = TableLayout(
    {**MESSAGE_COLUMNS, "reason": "string"},
    key=("reading_id",),
    split_by="received_at",
    is_primary=False,
)

# When messages share a turbine and timestamp, keep the one with the highest `reading_id`.
KEEP_LATEST_MESSAGE = keep_latest("reading_id")


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read messages from a Parquet file or folder."""
    return spark.read.schema(to_ddl_schema(MESSAGE_COLUMNS)).parquet(path)


def message_log_layout(spec: SeriesSpec) -> TableLayout:
    """Return an append-only log layout partitioned by day. Readers deduplicate, so appends are safe to retry."""
    columns = {name: MESSAGE_COLUMNS[name] for name in ("reading_id", *spec.columns)}
    return TableLayout(columns, key=(), split_by=spec.time)


def get_latest_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Return the latest message's raw `columns` and the total `row_count` per turbine and timestamp."""
    return merge_duplicates(
        drop_null_keys(messages, TURBINES),
        TURBINES.with_values(*columns),
        KEEP_LATEST_MESSAGE,
    )


def group_latest_by_turbine(messages: DataFrame, spec: SeriesSpec = TURBINES) -> Groups:
    """Group by turbine, keeping the latest values per timestamp and replacing NaN and infinity with null."""
    return group_by_series(
        nullify_non_finite(messages, spec.values), spec, KEEP_LATEST_MESSAGE
    )


def group_latest_by_turbine_day(
    messages: DataFrame, spec: SeriesSpec = TURBINES
) -> Groups:
    """Like `group_latest_by_turbine`, but also group by UTC day to spread high-frequency turbines across tasks."""
    return group_by_series_day(
        nullify_non_finite(messages, spec.values), spec, KEEP_LATEST_MESSAGE
    )


def prepare_series_readings(messages: DataFrame) -> DataFrame:
    """Cast the latest values per turbine and timestamp to the series table's types, leaving `is_anomaly` null."""
    readings = stored_values(get_latest_messages(messages, *MEASURES), MEASURES)
    return readings.selectExpr(*TURBINES.columns, "boolean(NULL) AS is_anomaly")


def quarantine_messages(messages: DataFrame, path: str) -> ParquetTable:
    """Idempotently quarantine messages with a null turbine ID or timestamp, recording the reason."""
    table = ParquetTable(messages.sparkSession, path, REJECTED_MESSAGES_LAYOUT)
    table.append_new(find_null_key_rows(messages, TURBINES))
    return table
