"""Spark session setup for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Unlike the legacy INT96 encoding, this one has statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming queries run for months, so let Spark clean up the checkpoints of completed micro-batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load or micro-batch generates more classes than the default cache size of 100, which forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    app_name: str = "tsquality", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `settings` extend or override the defaults, for example to set `spark.jars`.

    Results do not depend on these defaults, so the library also works with any other session.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULTS, **(settings or {})})
        .getOrCreate()
    )
