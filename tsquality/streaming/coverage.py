"""An index of the dates each turbine has in a daily table, used to avoid scanning that table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsquality.functions.names import as_aliased_columns
from tsquality.operators.columns import explode_labelled_rows
from tsquality.operators.summary import DATE_COL
from tsquality.sources.layouts import TableLayout
from tsquality.sources.parquet_table import ParquetTable
from tsquality.streaming.revision import RecomputeScope

COVERAGE_RUNS_LAYOUT = TableLayout(
    {"turbine_id": "bigint", "kind": "string", "first_day": "date", "last_day": "date"},
    key=("turbine_id", "kind", "first_day"),
)


class CoverageIndex:
    """Tracks `runs` of consecutive days on which a turbine's row in `daily` matches a predicate.

    `kinds` maps each coverage kind to its SQL predicate. A turbine that reports every day has a single
    run per kind, regardless of the length of its history.
    """

    def __init__(
        self, runs: ParquetTable, daily: ParquetTable, kinds: Mapping[str, str]
    ) -> None:
        self.runs = runs
        self.daily = daily
        self.kinds = kinds
        if not runs.partitions() and daily.partitions():
            self._store(self._days(daily.read()))

    def around(self, turbine_days: DataFrame) -> DataFrame:
        """Add coverage columns for each kind to `turbine_days`.

        `had_<kind>` indicates whether the day itself is covered. `<kind>_before` and `<kind>_after` are the
        nearest covered days on either side, and `first_<kind>` and `last_<kind>` are the earliest and latest.
        """
        aggregates = {}
        for kind in self.kinds:
            kind_filter = f"FILTER (WHERE kind = '{kind}'"
            aggregates |= {
                f"had_{kind}": f"bool_or({DATE_COL} BETWEEN first_day AND last_day) {kind_filter})",
                f"{kind}_before": f"max(least(last_day, {DATE_COL} - 1)) {kind_filter} AND first_day < {DATE_COL})",
                f"{kind}_after": f"min(greatest(first_day, {DATE_COL} + 1)) {kind_filter} AND last_day > {DATE_COL})",
                f"first_{kind}": f"min(first_day) {kind_filter})",
                f"last_{kind}": f"max(last_day) {kind_filter})",
            }
        return (
            turbine_days.join(self.runs.read().hint("merge"), "turbine_id", "left")
            .groupBy(*turbine_days.columns)
            .agg(*as_aliased_columns(aggregates))
        )

    def revise(self, scope: RecomputeScope) -> None:
        """Refresh the index from the daily table for the days in `scope`. This operation is idempotent."""
        kind_col = F.explode(F.lit(list(self.kinds)))
        retractions = scope.day_runs.select(
            "turbine_id", kind_col, "first_day", "last_day", F.lit(-1)
        )
        existing = self.runs.read().withColumn("weight", F.lit(1))
        self._store(
            existing.union(retractions).union(self._days(scope.inside(self.daily)))
        )

    def _days(self, daily_df: DataFrame) -> DataFrame:
        """Convert daily rows to single-day runs, weighted to override a retraction of the same day."""
        kind_matches = explode_labelled_rows(
            "kind",
            {kind: {"holds": predicate} for kind, predicate in self.kinds.items()},
        )
        covered_days = daily_df.select(
            "turbine_id", kind_matches, self.daily.partition.alias("day")
        ).where("holds")
        return covered_days.selectExpr(
            "turbine_id", "kind", "day AS first_day", "day AS last_day", "2 AS weight"
        )

    def _store(self, runs: DataFrame) -> None:
        """Overwrite the index with the date ranges where overlapping runs have a positive total weight."""
        window = Window.partitionBy("turbine_id", "kind").orderBy("day")
        weight_deltas = runs.selectExpr(
            "*", "stack(2, first_day, weight, last_day + 1, -weight) AS (day, rise)"
        )
        self.runs.overwrite(
            weight_deltas.groupBy("turbine_id", "kind", "day")
            .agg(F.expr("sum(rise) AS rise"))
            .where("rise != 0")
            .withColumn("weight", F.sum("rise").over(window))
            .where("(weight > 0) != (weight - rise > 0)")
            .withColumns(
                {"first_day": F.col("day"), "last_day": F.lead("day").over(window) - 1}
            )
            .where("weight > 0"),
            covering=self.runs.partitions(),
        )
