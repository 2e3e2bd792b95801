"""Streaming jobs whose results for a turbine and day depend only on that day's messages."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsquality.functions.time import DAY, add_steps, floor_time
from tsquality.operators.anomalies import AnomalyRule, with_daily_stats
from tsquality.operators.columns import nullify_non_finite
from tsquality.operators.keys import drop_null_keys
from tsquality.operators.summary import DATE_COL, statistic_names, summarise_days
from tsquality.series import POWER
from tsquality.sources.layouts import TableLayout
from tsquality.sources.messages import group_latest_by_turbine_day, message_log_layout
from tsquality.streaming.revision import TURBINE_DAY_KEY, RecomputeScope
from tsquality.streaming.runner import POWER_READING_COLUMNS, StreamJob
from tsquality.workspace import run_concurrently


class PerDayJob(StreamJob):
    """Appends messages to a log and recomputes `results` for the turbine-days affected by each batch."""

    message_columns = POWER_READING_COLUMNS
    layout: TableLayout

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.log = self.table("log", message_log_layout(POWER))
        self.results = self.table("results", self.layout)

    @abstractmethod
    def derive(self, messages: DataFrame) -> DataFrame:
        """Compute the results for whole turbine-days. `messages` may contain duplicates."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming = drop_null_keys(batch, POWER)
        changed_days = incoming.select(
            "turbine_id", floor_time("ts", DAY).alias("start_ts")
        ).distinct()
        scope, _ = run_concurrently(
            self.spark,
            lambda: RecomputeScope(
                changed_days.withColumn("end_ts", add_steps("start_ts", 1, DAY))
            ),
            lambda: self.log.append(incoming, rebalance=False),
        )
        if scope.days:
            scope.replace(
                self.results,
                self.derive(scope.inside(self.log).drop("start_ts", "end_ts")),
            )


class DailySummaries(PerDayJob):
    """Maintains power statistics per turbine and day, deduplicating redelivered messages."""

    layout = TableLayout(
        {
            "turbine_id": "bigint",
            DATE_COL: "date",
            "value_count": "bigint",
            **dict.fromkeys(statistic_names("power_output"), "double"),
        },
        key=TURBINE_DAY_KEY,
        split_by=DATE_COL,
    )

    def derive(self, messages: DataFrame) -> DataFrame:
        deduplicated = nullify_non_finite(messages, POWER.values).distinct()
        return summarise_days(
            deduplicated,
            POWER,
            "power_output",
            F.expr("count(power_output) AS value_count"),
        )


class AnomalyAlerts(PerDayJob):
    """Maintains alerts for readings above their daily threshold, retracting any that later data invalidates."""

    layout = TableLayout(
        {
            "turbine_id": "bigint",
            "ts": "timestamp",
            "power_output": "double",
            "threshold": "double",
        },
        key=("turbine_id", "ts"),
        split_by="ts",
    )
    rule = AnomalyRule()

    def derive(self, messages: DataFrame) -> DataFrame:
        readings = with_daily_stats(
            group_latest_by_turbine_day(messages, POWER), POWER, self.rule.target
        )
        alerts = readings.where(self.rule.holds("_day_mean", "_day_deviation"))
        return alerts.select(
            *POWER.columns,
            self.rule.threshold("_day_mean", "_day_deviation").alias("threshold"),
        )
