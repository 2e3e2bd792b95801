"""Streaming ingestion jobs that record CSV lines, latest readings, watermarks and outlier alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsquality.operators.columns import nullify_non_finite, explode_labelled_rows
from tsquality.operators.incremental import WATERMARK_COL, compute_watermarks
from tsquality.operators.keys import drop_null_keys
from tsquality.series import MEASURES, TURBINES
from tsquality.sources.csv_feed import (
    FEED_SCHEMA,
    accepted,
    parse_lines,
    read_lines,
    rejected,
    unpack_deliveries,
    clear_accepted_text,
)
from tsquality.sources.layouts import TableLayout
from tsquality.sources.messages import get_latest_messages, quarantine_messages
from tsquality.streaming.baseline import get_or_create_fences
from tsquality.streaming.runner import KEY_COLUMNS, StreamJob
from tsquality.workspace import checkpoint, run_concurrently, materialize

LANDED_LINES_LAYOUT = TableLayout(
    {**FEED_SCHEMA, "batch_id": "bigint"}, key=(), split_by="batch_id"
)
REJECTED_LINES_LAYOUT = TableLayout(
    {
        "source_file": "string",
        "line_text": "string",
        "reason": "string",
        "batch_id": "bigint",
    },
    key=(),
    split_by="batch_id",
)
READINGS_LAYOUT = TableLayout(
    {
        "turbine_id": "bigint",
        "ts": "timestamp",
        "reading_id": "bigint",
        **dict.fromkeys(MEASURES, "double"),
    },
    key=("turbine_id", "ts"),
    split_by="ts",
)
WATERMARKS_LAYOUT = TableLayout(
    {"turbine_id": "bigint", WATERMARK_COL: "timestamp", "advanced": "boolean"},
    key=("turbine_id",),
)
OUTLIER_ALERTS_LAYOUT = TableLayout(
    {
        "reading_id": "bigint",
        "measure_name": "string",
        "turbine_id": "bigint",
        "ts": "timestamp",
        "measured_value": "double",
        "side": "string",
    },
    key=("reading_id", "measure_name"),
    split_by="ts",
)


class FileIngest(StreamJob):
    """Ingests each CSV file exactly once. A retried batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.landed = self.table("landed", LANDED_LINES_LAYOUT)
        self.quarantine = self.table("quarantine", REJECTED_LINES_LAYOUT)

    def read_inbox(self, inbox: str, **options: str) -> DataFrame:
        return read_lines(self.spark, inbox, streaming=True, **options)

    def deliver(self, deliveries: DataFrame, inbox: str) -> None:
        unpack_deliveries(deliveries, inbox)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(clear_accepted_text(parse_lines(batch)))
        run_concurrently(
            self.spark,
            lambda: self.landed.overwrite(
                accepted(parsed).withColumn("batch_id", F.lit(batch_id))
            ),
            lambda: self.quarantine.overwrite(
                rejected(parsed).withColumn("batch_id", F.lit(batch_id))
            ),
        )


class NewestReadings(StreamJob):
    """Upserts the latest message per turbine and timestamp, even when versions arrive out of order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.readings = self.table("readings", READINGS_LAYOUT)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        quarantine_path = f"{self.folder}/quarantine"
        run_concurrently(
            self.spark,
            lambda: self._merge(batch),
            lambda: quarantine_messages(batch, quarantine_path),
        )

    def _merge(self, batch: DataFrame) -> None:
        incoming = READINGS_LAYOUT.conform(
            nullify_non_finite(drop_null_keys(batch, TURBINES), MEASURES)
        )
        versions = incoming.unionByName(self.readings.read_near(incoming))
        self.readings.overwrite(get_latest_messages(versions, "reading_id", *MEASURES))


class LatestMarks(StreamJob):
    """Tracks each turbine's watermark and whether the stream has `advanced` it past the `stored` series."""

    message_columns = KEY_COLUMNS

    def __init__(self, spark: SparkSession, folder: str, stored: DataFrame) -> None:
        super().__init__(spark, folder)
        self.marks = self.table("marks", WATERMARKS_LAYOUT)
        if not self.marks.partitions():
            self.marks.overwrite(
                compute_watermarks(stored, TURBINES).withColumn(
                    "advanced", F.lit(False)
                )
            )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming = drop_null_keys(batch, TURBINES).select("turbine_id", "ts")
        by_turbine = incoming.unionByName(
            self.marks.read(), allowMissingColumns=True
        ).groupBy("turbine_id")
        self.marks.overwrite(
            by_turbine.agg(
                F.expr(f"greatest(max({WATERMARK_COL}), max(ts)) AS {WATERMARK_COL}"),
                F.expr(
                    f"coalesce(max(advanced), true) OR coalesce(max(ts) > max({WATERMARK_COL}), false) AS advanced"
                ),
            )
        )


class OutlierAlerts(StreamJob):
    """Emits one alert per incoming value outside the outlier fences computed from `stored` on the first run."""

    message_columns = ("reading_id", *TURBINES.columns)

    def __init__(self, spark: SparkSession, folder: str, stored: DataFrame) -> None:
        super().__init__(spark, folder)
        self.fences = get_or_create_fences(stored, folder)
        self.alerts = self.table("alerts", OUTLIER_ALERTS_LAYOUT)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        outlier_exprs = {}
        for name, fence in self.fences.items():
            side = F.when(F.col(name) < fence.lower, "low").otherwise("high")
            outlier_exprs[name] = {
                "measured_value": name,
                "side": F.when(~fence.admits(name), side),
            }
        readings = nullify_non_finite(drop_null_keys(batch, TURBINES), MEASURES)
        flagged = readings.select(
            "reading_id",
            *TURBINES.identity,
            explode_labelled_rows("measure_name", outlier_exprs),
        )
        self.alerts.append_new(checkpoint(flagged.where("side IS NOT NULL").distinct()))
