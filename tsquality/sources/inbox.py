"""Streaming file source that watches a folder for new files."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default Spark ignores files more than a week older than the newest one, which would skip a late export
# that was moved into the folder. Readings are processed by event time, never by file modification time.
_MAX_FILE_AGE = "1000000d"


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that processes every file once, regardless of its modification time."""
    return spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
