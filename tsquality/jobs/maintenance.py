"""Maintenance jobs that correct and backfill stored data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsquality.functions.numbers import count_true
from tsquality.functions.time import utc_date
from tsquality.operators.anomalies import AnomalyRule, flag_by_summaries
from tsquality.operators.cleaning import clean_series
from tsquality.operators.columns import nullify_non_finite
from tsquality.operators.fill import interpolate_gaps, with_next_reading
from tsquality.operators.incremental import compare_with_stored
from tsquality.operators.summary import summarise_days
from tsquality.series import MEASURES, TURBINES
from tsquality.sources.layouts import SUMMARIES_LAYOUT
from tsquality.sources.store import KeyedTable, TurbineStore
from tsquality.workspace import materialize


def merge_corrections(series: KeyedTable, readings: DataFrame) -> DataFrame:
    """Upsert readings of any age into the series and return the changed rows with their `outcome`.

    A non-null measure overwrites the stored value; a null leaves it unchanged. The anomaly flag of
    a changed row is reset to null because it was computed from the old values.
    """
    compared = compare_with_stored(readings, series.read_near(readings), TURBINES)
    changes = materialize(
        compared.where("status != 'same'").selectExpr(
            *TURBINES.identity,
            *(
                f"coalesce({measure}, stored_{measure}) AS {measure}"
                for measure in MEASURES
            ),
            "boolean(NULL) AS is_anomaly",
            "if(status = 'absent', 'inserted', 'updated') AS outcome",
        )
    )
    # Only the days with an updated row need to be rewritten.
    series.upsert(changes.where("outcome = 'updated'"))
    series.append(changes.where("outcome = 'inserted'"))
    return changes


def refresh_summaries(
    summaries: KeyedTable, stored: DataFrame, readings: DataFrame
) -> DataFrame:
    """Recompute and upsert full-day summaries where `readings` change the `stored` power output.

    Returns these summaries before storage rounding, with an `outcome` of 'replaced' or 'inserted'.
    """
    incoming = readings.where("power_output IS NOT NULL").selectExpr(
        *TURBINES.identity, "power_output AS incoming"
    )
    stored_power = stored.selectExpr(*TURBINES.identity, "power_output AS stored")
    merged = incoming.join(stored_power, TURBINES.identity, "full")
    merged = merged.selectExpr("*", "coalesce(incoming, stored) AS power_output")
    daily = summarise_days(
        merged,
        TURBINES,
        "power_output",
        F.expr("any(NOT power_output <=> stored) AS changed"),
    )
    existing = summaries.read_near(readings.select(utc_date("ts").alias("stat_date")))
    existing = existing.selectExpr(*SUMMARIES_LAYOUT.key, "'replaced' AS outcome")
    refreshed = (
        daily.where("changed")
        .drop("changed")
        .join(existing, list(SUMMARIES_LAYOUT.key), "left")
    )
    refreshed = materialize(refreshed.fillna({"outcome": "inserted"}))
    summaries.upsert(refreshed)
    return refreshed


def apply_corrections(
    store: TurbineStore, readings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Update both tables and return the results of `merge_corrections` and `refresh_summaries`.

    The series is written last so that an interrupted run is safe to retry: until that write, the
    readings still differ from the series and a rerun detects the same changes.
    """
    readings = materialize(readings)
    summaries = refresh_summaries(
        store.summaries, store.series.read_near(readings), readings
    )
    return merge_corrections(store.series, readings), summaries


def repair_gaps(series: KeyedTable) -> DataFrame:
    """Interpolate and insert the missing hours between stored rows, returning them before storage rounding."""
    pairs = with_next_reading(nullify_non_finite(series.read(), MEASURES), TURBINES)
    interpolated = materialize(interpolate_gaps(pairs, TURBINES))
    series.append(interpolated.withColumn("is_anomaly", F.lit(None)))
    return interpolated


def reclean_history(
    store: TurbineStore, rule: AnomalyRule = AnomalyRule()
) -> DataFrame:
    """Rerun cleaning and anomaly detection on the full stored series, and rebuild both tables.

    Each table is swapped only after its new contents are fully written, and the series is swapped
    last, so an interruption always leaves a complete series. Returns the rebuilt series before
    storage rounding, with a `filled_values` count for each row.
    """
    cleaned = clean_series(store.series.read(), TURBINES, merge=None)
    filled_count = count_true(_was_filled(measure) for measure in MEASURES)
    cleaned_rows = cleaned.with_origins().select(
        *TURBINES.columns, filled_count.alias("filled_values")
    )
    rebuilt = materialize(cleaned.flag(cleaned_rows, rule))
    store.summaries.replace_all(summarise_days(rebuilt, TURBINES, "power_output"))
    store.series.replace_all(rebuilt)
    return rebuilt


def backfill_flags(
    series: KeyedTable, summaries: DataFrame, rule: AnomalyRule = AnomalyRule()
) -> None:
    """Recompute every stored row's anomaly flag from the given daily summaries, leaving other columns unchanged."""
    series.replace_all(flag_by_summaries(series.read(), summaries, TURBINES, rule))


def _was_filled(measure: str) -> Column:
    return F.expr(f"{measure}_origin != 'observed' AND {measure} IS NOT NULL")
