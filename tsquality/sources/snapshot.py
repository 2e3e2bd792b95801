"""Read input tables from a snapshot folder, where each is stored as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tsquality.sources.layouts import SERIES_LAYOUT, SUMMARIES_LAYOUT, to_ddl_schema
from tsquality.sources.messages import MESSAGE_COLUMNS

# Explicit schemas avoid an inference job per read and ensure timestamps without a time zone are read as UTC.
TABLES = {
    "turbine_readings": MESSAGE_COLUMNS,
    "feed_files": {
        "file_id": "bigint",
        "file_name": "string",
        "arrived_at": "timestamp",
        "content": "string",
    },
    "stored_readings": SERIES_LAYOUT.columns,
    "stored_summaries": SUMMARIES_LAYOUT.columns,
    "events": {
        "event_id": "bigint",
        "ts": "timestamp",
        "user_id": "bigint",
        "event_type": "string",
        "value": "double",
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table using its schema from `TABLES`."""
    return spark.read.schema(to_ddl_schema(TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )
