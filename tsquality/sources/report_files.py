"""Human-readable reports: folders of CSV files whose rows are globally sorted when read in file name order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tsquality.operators.joins import Lookup
from tsquality.workspace import materialize

_CSV_OPTIONS = {
    "header": True,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_report(df: DataFrame, sort_cols: Sequence[str], folder: str) -> None:
    """Write `df` to a new folder as CSV. Each task sorts and writes one range partition of `sort_cols`."""
    df.orderBy(*sort_cols).write.options(**_CSV_OPTIONS, maxRecordsPerFile=0).csv(
        folder
    )


def read_report(
    spark: SparkSession, folder: str, schema: StructType, row_number_col: str
) -> DataFrame:
    """Read a report, adding each row's 1-based position across all files as `row_number_col`.

    Row numbers are computed from a cumulative offset per file split, so the rows are never sorted or shuffled.
    """
    split_key = ["_file", "_start"]
    lines = materialize(
        spark.read.options(**_CSV_OPTIONS, mode="FAILFAST")
        .csv(folder, schema)
        .selectExpr(
            "*",
            "_metadata.file_name AS _file",
            "_metadata.file_block_start AS _start",
            "monotonically_increasing_id() AS _place",
        )
    )
    split_stats = lines.groupBy(*split_key).agg(
        F.expr("count(*) AS _lines"), F.expr("max(_place) AS _last")
    )
    offset = F.sum("_lines").over(Window.orderBy(*split_key)) - F.col("_last")
    lines_with_offset = Lookup.of(
        split_stats.select(*split_key, offset.alias("_shift")), split_key
    ).join(lines)
    return lines_with_offset.select(
        *schema.names, F.expr("_place + _shift").alias(row_number_col)
    )
