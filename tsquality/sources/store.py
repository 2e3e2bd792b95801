"""The two target tables, hourly series and daily summaries, stored as Parquet folders or in a database."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tsquality.functions.names import as_aliased_columns
from tsquality.operators.incremental import compute_watermarks
from tsquality.operators.summary import with_date
from tsquality.series import TURBINES
from tsquality.sources.database import Database
from tsquality.sources.jdbc_table import JdbcTable
from tsquality.sources.layouts import SERIES_LAYOUT, SUMMARIES_LAYOUT
from tsquality.sources.parquet_table import ParquetTable

# Both implement create, read, read_near, append, append_new, upsert and replace_all.
KeyedTable = ParquetTable | JdbcTable


@dataclass(frozen=True)
class TurbineStore:
    """The hourly `series`, keyed by turbine and timestamp, and the daily `summaries`, keyed by turbine and date."""

    series: KeyedTable
    summaries: KeyedTable

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        series: str,
        summaries: str,
        database: Database | None = None,
    ) -> TurbineStore:
        """Open a store. `series` and `summaries` are table names if `database` is given, otherwise folder paths."""
        if database is None:
            return cls(
                ParquetTable(spark, series, SERIES_LAYOUT),
                ParquetTable(spark, summaries, SUMMARIES_LAYOUT),
            )
        return cls(
            JdbcTable(spark, database, series, SERIES_LAYOUT),
            JdbcTable(spark, database, summaries, SUMMARIES_LAYOUT),
        )

    def create(self) -> None:
        """Create the tables that do not exist yet."""
        self.series.create()
        self.summaries.create()

    def latest_times(
        self, with_values: bool = False, since: str | None = None
    ) -> DataFrame:
        """Return each turbine's watermark (latest stored timestamp), optionally with that row's measures.

        Passing `since` allows earlier partitions to be pruned, so turbines with no rows on or after
        that date may be omitted.
        """
        series = self.series
        df = (
            series.read_latest()
            if isinstance(series, JdbcTable)
            else series.read(series.partitions(since))
        )
        return compute_watermarks(df, TURBINES, with_values)

    def row_counts(self, group_cols: Sequence[str], **aggregates: str) -> DataFrame:
        """Count `hour_rows` and `summary_rows` across both tables, grouped by `turbine_id`, `stat_date` or both.

        Additional `aggregates` may reference columns from either table.
        """
        combined = with_date(self.series.read(), TURBINES).unionByName(
            self.summaries.read(), allowMissingColumns=True
        )
        counts = {"hour_rows": "count(ts)", "summary_rows": "count_if(ts IS NULL)"}
        return combined.groupBy(*group_cols).agg(
            *as_aliased_columns(counts | aggregates)
        )
