"""Base class for Structured Streaming jobs.

Late readings are never dropped, so no watermark can bound Spark's built-in state store. Jobs keep
their state in Parquet tables partitioned by day instead, and each micro-batch touches only the
affected partitions. Every job applies batches idempotently, which together with the stream's
checkpoint gives exactly-once semantics across restarts and failures.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tsquality.series import TURBINES
from tsquality.sources.inbox import create_stream_reader
from tsquality.sources.layouts import TableLayout, to_ddl_schema
from tsquality.sources.messages import MESSAGE_COLUMNS
from tsquality.sources.parquet_table import ParquetTable
from tsquality.workspace import scratch_space

# Column subsets for jobs that do not need the full message schema.
KEY_COLUMNS = tuple(TURBINES.identity)
POWER_READING_COLUMNS = ("reading_id", *KEY_COLUMNS, "power_output")


class StreamJob(ABC):
    """A streaming job that maintains the tables in `folder`, which also holds its checkpoint."""

    message_columns: Sequence[str] = tuple(MESSAGE_COLUMNS)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def table(self, name: str, layout: TableLayout) -> ParquetTable:
        """Return the named table in the job's folder."""
        return ParquetTable(self.spark, f"{self.folder}/{name}", layout)

    def read_inbox(self, inbox: str, **options: str) -> DataFrame:
        """Read the Parquet message files arriving in `inbox` as a streaming DataFrame."""
        schema = to_ddl_schema(
            {name: MESSAGE_COLUMNS[name] for name in self.message_columns}
        )
        return (
            create_stream_reader(self.spark)
            .schema(schema)
            .options(**options)
            .parquet(inbox)
        )

    def deliver(self, messages: DataFrame, inbox: str) -> None:
        """Append archived messages to `inbox` in the format that `read_inbox` expects."""
        messages.select(*self.message_columns).write.mode("append").parquet(inbox)

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        Run a micro-batch every `trigger_interval` if given. Otherwise, process all available data and stop.
        """
        writer = stream.writeStream.foreachBatch(self._run).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, inbox: str, **options: str) -> None:
        """Process the files added to `inbox` since the last run, then stop."""
        self.start(self.read_inbox(inbox, **options)).awaitTermination()

    def _run(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_space(self.spark):
            self.apply(batch, batch_id)
