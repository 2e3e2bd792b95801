"""Baseline state computed from the stored series on a stream's first run and persisted across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tsquality.operators.incremental import WATERMARK_COL, compute_watermarks
from tsquality.operators.joins import Lookup
from tsquality.operators.outliers import Fence, Fences, exact_fences, fences_to_df
from tsquality.series import MEASURES, TURBINES
from tsquality.sources.layouts import TableLayout
from tsquality.sources.parquet_table import ParquetTable

FENCES_LAYOUT = TableLayout(
    {"measure_name": "string", "value_count": "bigint", "q1": "double", "q3": "double"},
    key=("measure_name",),
)
INITIAL_WATERMARKS_LAYOUT = TableLayout(
    {"turbine_id": "bigint", WATERMARK_COL: "timestamp"}, key=("turbine_id",)
)


def get_or_create_fences(stored: DataFrame, folder: str) -> Fences:
    """Load the outlier fences from `folder`, or compute them from `stored` and save them if none exist."""
    table = ParquetTable(stored.sparkSession, f"{folder}/fences", FENCES_LAYOUT)
    if table.partitions():
        return {name: Fence(*stats) for name, *stats in table.read().collect()}
    fences = exact_fences(stored, MEASURES)
    table.overwrite(fences_to_df(stored.sparkSession, fences))
    return fences


def get_or_create_watermarks_and_fences(
    stored: DataFrame, folder: str
) -> tuple[Lookup, Fences]:
    """Load or initialize the turbine watermarks and fences. Fences are written last, as the commit marker for both."""
    spark = stored.sparkSession
    watermarks = ParquetTable(spark, f"{folder}/start_marks", INITIAL_WATERMARKS_LAYOUT)
    if not ParquetTable(spark, f"{folder}/fences", FENCES_LAYOUT).partitions():
        watermarks.replace_all(compute_watermarks(stored, TURBINES))
    return Lookup.of(
        watermarks.read(),
        TURBINES.keys,
        last_micros=f"unix_micros(max({WATERMARK_COL}))",
    ), get_or_create_fences(stored, folder)
