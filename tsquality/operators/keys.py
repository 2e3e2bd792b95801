"""Key handling for readings: null key filtering, deduplication, and grouping into ordered series."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsquality.functions.names import Expressions, as_columns, as_aliased_columns
from tsquality.functions.time import micros_between, utc_date
from tsquality.operators.groups import Groups
from tsquality.operators.skew import is_large, compute_group_sizes, partitioned
from tsquality.series import SeriesSpec

# One row per key and timestamp: a plain DataFrame, or the result of `group_by_series` or `group_by_series_day`.
Readings = DataFrame | Groups

# Name of the UTC date column added by `group_by_series_day`.
DAY_KEY = "_date"


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique has duplicates."""


@dataclass(frozen=True)
class MergeStrategy:
    """Strategy for merging rows with the same key and timestamp by applying `aggregate` to each value column.

    `version` names the version column if the aggregate simply selects the row with the highest version.
    """

    aggregate: Callable[[str], Column]
    version: str | None = None

    def of(self, names: Sequence[str]) -> dict[str, Column]:
        return {col_name: self.aggregate(col_name) for col_name in names}


MERGE_AVG = MergeStrategy(F.avg)
MERGE_MAX = MergeStrategy(F.max)


def keep_latest(version_col: str) -> MergeStrategy:
    """Keep the values of the row with the highest version, including nulls. Ties must be exact duplicates."""
    return MergeStrategy(lambda col_name: F.max_by(col_name, version_col), version_col)


def drop_null_keys(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Drop rows with a null series key or timestamp."""
    return df.where(_has_key(spec))


def find_null_key_rows(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Return rows with a null series key or timestamp, with a `reason` naming the first such column."""
    when_clauses = " ".join(
        f"WHEN {col_name} IS NULL THEN 'missing_{col_name}'"
        for col_name in spec.identity
    )
    return df.where(f"NOT ({_has_key(spec)})").selectExpr(
        "*", f"CASE {when_clauses} END AS reason"
    )


def _has_key(spec: SeriesSpec) -> str:
    return " AND ".join(f"{col_name} IS NOT NULL" for col_name in spec.identity)


def group_by_series(
    readings: Readings,
    spec: SeriesSpec,
    strategy: MergeStrategy | None = None,
    largest: int | None = None,
) -> Groups:
    """Group rows with non-null keys by series, ordered by time. `largest` is a known upper bound on rows per series.

    `strategy` merges duplicate keys and keeps only the series columns, sharing its shuffle and sort
    with the next operation on the groups. The result's `extent` is the time span of the longest series.
    """
    if isinstance(readings, DataFrame):
        is_timestamp = (spec.time, "timestamp") in readings.dtypes
        time_span = (
            micros_between(f"min({spec.time})", f"max({spec.time})")
            if is_timestamp
            else None
        )
        readings = Groups.of(
            drop_null_keys(readings, spec), spec.keys, [spec.time], largest, time_span
        )
    return (
        readings
        if strategy is None
        else merge_duplicate_timestamps(
            readings, strategy.of(spec.values), strategy.version
        )
    )


def group_by_series_day(
    readings: Readings,
    spec: SeriesSpec,
    strategy: MergeStrategy | None = None,
    largest: int | None = None,
) -> Groups:
    """Like `group_by_series`, but group by series and UTC date, which is added as `DAY_KEY`."""
    date_column = {DAY_KEY: utc_date(spec.time)}
    if isinstance(readings, DataFrame):
        readings = Groups.of(
            drop_null_keys(readings, spec).withColumns(date_column),
            [*spec.keys, DAY_KEY],
            [spec.time],
            largest,
        )
    elif DAY_KEY not in readings.keys:
        readings = readings.with_columns(date_column).subdivide([DAY_KEY], [spec.time])
    return group_by_series(readings, spec, strategy)


def merge_duplicate_timestamps(
    series: Groups, aggregates: Expressions, version_col: str | None = None
) -> Groups:
    """Deduplicate to one row per series and timestamp, applying `aggregates` to the duplicates.

    Non-skewed series keep the last duplicate, which needs no aggregation when ordered by `version_col`.
    Hot series use hash aggregation, so any number of duplicates is combined before the shuffle.
    """
    (time_col,) = series.order
    key_cols = [*series.keys, time_col]

    def deduplicate(df: DataFrame) -> DataFrame:
        series_window = Window.partitionBy(*series.keys).orderBy(
            [time_col, version_col] if version_col else [time_col]
        )
        df = df.withColumn("_following", F.lead(time_col).over(series_window))
        if version_col is None:
            key_window = Window.partitionBy(*key_cols)
            df = df.withColumns(
                {
                    col_name: expr.over(key_window)
                    for col_name, expr in as_columns(aggregates).items()
                }
            )
        return df.where(f"_following IS DISTINCT FROM {time_col}").select(
            *key_cols, *aggregates
        )

    return series.transform(
        deduplicate,
        hot_step=lambda df: df.groupBy(*key_cols).agg(*as_aliased_columns(aggregates)),
    )


def merge_duplicates(
    df: DataFrame, spec: SeriesSpec, strategy: MergeStrategy
) -> DataFrame:
    """Return one row per key and timestamp, with the merged values and the source `row_count`.

    The result is partitioned by key and timestamp, which suits a join on both. Duplicates are rare, so
    for large versioned inputs only the hot series are pre-aggregated before the shuffle.
    """
    value_aggs = strategy.of(spec.values)
    if strategy.version:
        hot_groups, _, row_count = compute_group_sizes(df, spec.keys)
        if is_large(df.sparkSession, row_count):
            partial_aggs = strategy.of([*spec.values, strategy.version])
            counted_df = df.selectExpr(*spec.identity, *partial_aggs, "1L AS row_count")
            if hot_groups:
                hot_df = (
                    df.where(hot_groups.condition)
                    .groupBy(*spec.identity)
                    .agg(*as_aliased_columns(partial_aggs), F.count("*"))
                )
                counted_df = counted_df.where(~hot_groups.condition).union(hot_df)
            grouped = partitioned(counted_df, spec.identity, row_count).groupBy(
                *spec.identity
            )
            return grouped.agg(
                *as_aliased_columns({**value_aggs, "row_count": "sum(row_count)"})
            )
    return df.groupBy(*spec.identity).agg(
        *as_aliased_columns({**value_aggs, "row_count": "count(*)"})
    )


def require_unique(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> None:
    """Raise `DuplicateKeyError` with an example if any key is duplicated. Pass `row_count` to skip the count."""
    row_count = df.count() if row_count is None else row_count
    if is_large(df.sparkSession, row_count):
        df = partitioned(df, keys, row_count)
    duplicates_df = (
        df.groupBy(*keys).agg(F.expr("count(*) AS row_count")).where("row_count > 1")
    )
    example = duplicates_df.agg(F.min(F.struct("*"))).first()[0]
    if example is not None:
        raise DuplicateKeyError(f"a key repeats: {example.asDict()}")


def find_key_conflicts(df: DataFrame, spec: SeriesSpec, version_col: str) -> DataFrame:
    """Count the rows, distinct `version_col` values and distinct value combinations of each duplicate key."""

    def select_duplicates(subset_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*spec.keys).orderBy(spec.time)
        adjacent_times = {
            "_previous": F.lag(spec.time).over(window),
            "_following": F.lead(spec.time).over(window),
        }
        return subset_df.withColumns(adjacent_times).where(
            f"{spec.time} IN (_previous, _following)"
        )

    def count_by_values(subset_df: DataFrame) -> DataFrame:
        counts_df = subset_df.groupBy(*spec.columns, version_col).count()
        return counts_df.groupBy(*spec.columns).agg(
            *as_aliased_columns({"_rows": "sum(count)", "_versions": "count(*)"})
        )

    combinations = group_by_series(df, spec).transform(
        lambda subset_df: count_by_values(select_duplicates(subset_df)), count_by_values
    )
    count_aggs = {
        "row_count": "sum(_rows)",
        f"{version_col}s": "sum(_versions)",
        "versions": "count(*)",
    }
    return (
        combinations.rows.groupBy(*spec.identity)
        .agg(*as_aliased_columns(count_aggs))
        .where("row_count > 1")
    )
