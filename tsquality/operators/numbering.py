"""Consecutive row numbering for data too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsquality.operators.joins import Lookup
from tsquality.workspace import materialize


def numbered(df: DataFrame, output_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add a zero-based row number as `output_col`, following the current row order.

    With `keys`, which must not be null, each group is numbered separately, in no particular order.
    The input rows are not shuffled: each partition is offset by the row count of the preceding partitions.
    """
    ordered_df = df.sortWithinPartitions(*keys) if keys else df
    indexed_df = materialize(
        ordered_df.withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    counts_df = indexed_df.groupBy(*keys, "_partition").agg(
        F.expr("count(*) AS _rows"), F.expr("min(_place) AS _first")
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_partition")
    ) - F.col("_rows")
    offsets_df = counts_df.select(
        *keys, "_partition", (preceding_count - F.col("_first")).alias("_shift")
    )
    joined_df = Lookup.of(offsets_df, [*keys, "_partition"]).join(indexed_df)
    return joined_df.withColumn(output_col, F.expr("_place + _shift")).drop(
        "_partition", "_place", "_shift"
    )
