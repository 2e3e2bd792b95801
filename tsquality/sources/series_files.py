"""Read any keyed time series from Parquet files or CSV files with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsquality.series import SeriesSpec

FILE_FORMATS = ("csv", "parquet")

_CSV_OPTIONS = {
    "header": True,
    "inferSchema": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "timeZone": "UTC",
}


def read_series(
    spark: SparkSession,
    path: str,
    spec: SeriesSpec,
    file_format: str = "csv",
    schema: str | None = None,
) -> DataFrame:
    """Read the columns in `spec`. Timestamps without a time zone are read as UTC; malformed CSV lines fail the read.

    Without a `schema`, such as 'id int, at timestamp, level double', CSV column types are
    inferred, which requires an extra pass over the files.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"the format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
    options = _CSV_OPTIONS if file_format == "csv" else {}
    df = spark.read.load(path, file_format, schema, **options).select(*spec.columns)
    time_dtype = dict(df.dtypes)[spec.time]
    if time_dtype == "timestamp":
        return df
    if time_dtype not in ("timestamp_ntz", "date"):
        raise ValueError(
            f"the column {spec.time} must hold times or dates, not {time_dtype}"
        )
    epoch_micros = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', cast({spec.time} AS timestamp_ntz))"
    return df.withColumn(spec.time, F.timestamp_micros(F.expr(epoch_micros)))
