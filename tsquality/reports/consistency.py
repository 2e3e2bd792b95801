"""Reconcile the stored tables with each other and with the source messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsquality.functions.numbers import TOLERANCE
from tsquality.functions.time import steps_between
from tsquality.operators.columns import stored_values
from tsquality.operators.incremental import (
    WATERMARK_COL,
    find_late_rows,
    compare_with_stored,
    compute_watermarks,
)
from tsquality.operators.joins import Lookup
from tsquality.operators.summary import statistic_names, summarise_days
from tsquality.series import MEASURES, TURBINES
from tsquality.sources.layouts import SUMMARIES_LAYOUT
from tsquality.sources.messages import get_latest_messages

# Maximum difference between a stored and a recomputed statistic that rounding alone can cause.
ROUNDING_TOLERANCE = 0.01


def find_late_readings(messages: DataFrame, stored_readings: DataFrame) -> DataFrame:
    """Return the latest version of each reading at or before its turbine's watermark, which incremental loads skip.

    `status` is 'same' for a harmless duplicate, 'different' for a correction and 'absent' for data never stored.
    """
    watermarks = Lookup.of(compute_watermarks(stored_readings, TURBINES), TURBINES.keys)
    late_df = get_latest_messages(
        find_late_rows(messages, watermarks, TURBINES),
        "reading_id",
        WATERMARK_COL,
        *MEASURES,
    )
    seconds_behind = steps_between("ts", WATERMARK_COL, timedelta(seconds=1)).alias(
        "seconds_behind"
    )
    compared_df = compare_with_stored(
        stored_values(late_df, MEASURES), stored_readings, TURBINES
    )
    return compared_df.select(
        *TURBINES.identity, "reading_id", seconds_behind, "status"
    )


def reconcile_summaries(stored_readings: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the turbine-days whose stored summary is inconsistent with the stored readings.

    `problem` is 'missing_summary', 'orphan_summary' (no readings) or 'mismatch'.
    """
    stat_cols = statistic_names("power_output")
    recomputed_df = summarise_days(
        stored_readings, TURBINES, "power_output", F.expr("count(*) AS hour_rows")
    )
    recorded_df = summaries.select(
        *SUMMARIES_LAYOUT.key, F.struct(*stat_cols).alias("recorded")
    )
    max_diff = ROUNDING_TOLERANCE + TOLERANCE
    mismatch_expr = " OR ".join(
        f"isnull({name}) != isnull(recorded.{name}) OR abs({name} - recorded.{name}) > {max_diff}D"
        for name in stat_cols
    )
    problem_expr = f"""CASE
        WHEN recorded IS NULL THEN 'missing_summary'
        WHEN hour_rows IS NULL THEN 'orphan_summary'
        WHEN {mismatch_expr} THEN 'mismatch' END"""
    return (
        recomputed_df.join(recorded_df, list(SUMMARIES_LAYOUT.key), "full")
        .selectExpr(
            *SUMMARIES_LAYOUT.key,
            f"{problem_expr} AS problem",
            "coalesce(hour_rows, 0) AS hour_rows",
        )
        .where("problem IS NOT NULL")
    )
