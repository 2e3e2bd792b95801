"""Change detection for incremental loads. Each series resumes from its watermark, the latest stored timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsquality.operators.joins import Lookup
from tsquality.series import SeriesSpec

WATERMARK_COL = "latest_timestamp"


def compute_watermarks(
    df: DataFrame, spec: SeriesSpec, with_values: bool = False
) -> DataFrame:
    """Return the `latest_timestamp` of each series, optionally with that row's values as `latest_<name>`."""
    latest_values = (
        [F.max_by(name, spec.time).alias(f"latest_{name}") for name in spec.values]
        if with_values
        else []
    )
    return df.groupBy(*spec.keys).agg(
        F.max(spec.time).alias(WATERMARK_COL), *latest_values
    )


def is_after_watermark(spec: SeriesSpec) -> Column:
    """Return a predicate that is true if a row is strictly after its joined watermark, or the watermark is null."""
    return F.expr(f"{WATERMARK_COL} IS NULL OR {spec.time} > {WATERMARK_COL}")


def filter_after_watermarks(
    df: DataFrame, watermarks: Lookup, spec: SeriesSpec
) -> DataFrame:
    """Return rows strictly after their series' watermark, plus all rows of series with no watermark."""
    return (
        watermarks.join(df, "left").where(is_after_watermark(spec)).select(*df.columns)
    )


def find_late_rows(df: DataFrame, watermarks: Lookup, spec: SeriesSpec) -> DataFrame:
    """Return rows at or before their series' watermark, with the watermark attached. Incremental loads skip these."""
    return watermarks.join(df).where(F.col(spec.time) <= F.col(WATERMARK_COL))


def compare_with_stored(
    incoming_df: DataFrame, stored: DataFrame, spec: SeriesSpec
) -> DataFrame:
    """Add `stored_<value>` and `status` columns. Incoming readings must have unique keys and use the storage types.

    `status` is 'absent' for a new key, 'different' if any non-null value differs from the stored one,
    and 'same' otherwise.
    """
    existing_df = stored.selectExpr(
        *spec.identity,
        "true AS _known",
        *(f"{name} AS stored_{name}" for name in spec.values),
    )
    has_changed = " OR ".join(
        f"NOT coalesce({name}, stored_{name}) <=> stored_{name}" for name in spec.values
    )
    status = F.expr(
        f"CASE WHEN _known IS NULL THEN 'absent' WHEN {has_changed} THEN 'different' ELSE 'same' END"
    )
    return (
        incoming_df.join(existing_df.hint("merge"), spec.identity, "left")
        .withColumn("status", status)
        .drop("_known")
    )
