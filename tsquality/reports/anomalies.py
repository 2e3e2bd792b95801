"""Summary reports for investigating power anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsquality.functions.names import as_aliased_columns
from tsquality.functions.time import utc_date, week_start
from tsquality.operators.anomalies import AnomalyRule, with_daily_stats
from tsquality.operators.cleaning import CleanedSeries
from tsquality.operators.joins import Lookup
from tsquality.operators.runs import merge_consecutive_steps
from tsquality.operators.summary import DATE_COL, sample_stddev, with_date
from tsquality.series import POWER
from tsquality.workspace import checkpoint


def flag_two_sided_anomalies(cleaned: CleanedSeries) -> DataFrame:
    """Flag cleaned power values far from their daily mean, setting `side` to 'high', 'low' or 'none'."""
    with_stats_df = with_daily_stats(cleaned.days(cleaned.rows), POWER, "power_output")
    side_expr = "CASE WHEN NOT is_anomaly THEN 'none' WHEN power_output > _day_mean THEN 'high' ELSE 'low' END"
    flagged_df = with_stats_df.withColumn(
        "is_anomaly", AnomalyRule(side="both").holds("_day_mean", "_day_deviation")
    )
    return flagged_df.selectExpr(*POWER.columns, f"{side_expr} AS side", "is_anomaly")


def find_anomaly_episodes(cleaned: CleanedSeries) -> DataFrame:
    """Return one row per run of consecutive anomalies per turbine, with its `peak_power`. Runs can span midnight."""
    anomalies = cleaned.series(cleaned.flag(cleaned.rows).where("is_anomaly"))
    return merge_consecutive_steps(
        anomalies, POWER, F.expr("max(power_output) AS peak_power")
    )


def rank_turbines_by_week(cleaned: CleanedSeries, top_n: int = 10) -> DataFrame:
    """Return each week's `top_n` turbines by anomaly count, breaking ties by lowest turbine ID.

    Each task shuffles only its local top rows for the ranking.
    """
    rank_window = Window.partitionBy("week_start").orderBy(
        F.desc("anomaly_count"), "turbine_id"
    )
    return (
        cleaned.flag(cleaned.rows)
        .where("is_anomaly")
        .groupBy(week_start(utc_date("ts")).alias("week_start"), "turbine_id")
        .agg(F.expr("count(*) AS anomaly_count"))
        .select(
            "week_start",
            F.row_number().over(rank_window).alias("place"),
            "turbine_id",
            "anomaly_count",
        )
        .where(F.col("place") <= top_n)
    )


def compare_days_with_fleet(readings: DataFrame) -> DataFrame:
    """Compute daily mean power per turbine and flag means far above or below the fleet mean for that date."""
    power_df = with_date(readings.where("power_output IS NOT NULL"), POWER)
    daily_df = checkpoint(
        power_df.groupBy("turbine_id", DATE_COL).agg(
            F.expr("avg(power_output) AS avg_power_output")
        )
    )
    fleet_aggs = {
        "fleet_mean": "avg(avg_power_output)",
        "fleet_stddev": sample_stddev("avg_power_output"),
    }
    fleet_lookup = Lookup.of(
        daily_df.groupBy(DATE_COL).agg(*as_aliased_columns(fleet_aggs)), [DATE_COL]
    )
    is_anomaly = AnomalyRule("avg_power_output", side="both").holds(
        "fleet_mean", "nullif(fleet_stddev, 0)"
    )
    return fleet_lookup.join(daily_df).select(
        *daily_df.columns, *fleet_aggs, is_anomaly.alias("is_anomaly")
    )
