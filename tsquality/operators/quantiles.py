"""Exact distributed quantiles, computed without collecting a column's values on a single node.

Uses the nearest-rank method without interpolation: the K-th percentile of n values is the value at
ascending rank ceil(n * K / 100). Values must be finite or null; nulls are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsquality.functions.names import quoted
from tsquality.operators.groups import Groups

# Power of ten that shifts a value's first four digits left of the decimal point. Common magnitudes skip log10.
_FOUR_DIGIT_SCALE = """CASE WHEN abs(value) < 10 THEN 1000 WHEN abs(value) < 100 THEN 100 WHEN abs(value) < 1000 THEN 10
    ELSE pow(10, 3 - floor(log10(abs(value)))) END"""

_REFINEMENT_BUCKETS = 65_536


class ColumnQuantiles(NamedTuple):
    """A column's non-null count and requested percentiles, which are None if the count is zero."""

    value_count: int
    values: tuple[float | None, ...]


class _Bracket(NamedTuple):
    """A search interval from `low` to `high`, and the target value's `rank` within it."""

    low: float
    high: float
    rank: int


# Current search intervals, keyed by column name and percent.
_Brackets = dict[tuple[str, int], _Bracket]


def column_quantiles(
    df: DataFrame, col_names: Sequence[str], percents: Sequence[int]
) -> dict[str, ColumnQuantiles]:
    """Compute exact percentiles of whole columns by iterative histogram refinement.

    Each pass scans `df` once for all columns and shuffles only a histogram of bounded size. The
    first pass uses one bucket per number of up to four digits and one per interval between two such
    numbers, which is enough for typical sensor data. Later passes split only the buckets that contain
    an unresolved target rank.
    """
    values_sql = ", ".join(f"double({quoted(col_name)})" for col_name in col_names)
    first_pass_df = (
        df.selectExpr(f"posexplode(array({values_sql})) AS (search, value)")
        .where("value IS NOT NULL")
        .selectExpr("*", f"{_FOUR_DIGIT_SCALE} AS scale")
        .selectExpr("search", "value", "rint(value * scale) / scale AS short")
        .selectExpr("*", "sign(value - short) AS side")
    )
    rank_filter = " OR ".join(
        f"{_rank_sql(percent)} BETWEEN below + 1 AND below + copies"
        for percent in percents
    )
    counts = dict.fromkeys(col_names, 0)
    brackets: _Brackets = {}
    for bucket in (
        _histogram(first_pass_df, "short", "side").where(rank_filter).collect()
    ):
        col_name = col_names[bucket.search]
        counts[col_name] = bucket.value_count
        for percent in percents:
            rank = (bucket.value_count * percent + 99) // 100 - bucket.below
            if 0 < rank <= bucket.copies:
                brackets[col_name, percent] = _Bracket(bucket.low, bucket.high, rank)
    while unresolved := {
        target: bracket
        for target, bracket in brackets.items()
        if bracket.low < bracket.high
    }:
        brackets |= _narrow_brackets(df, unresolved)
    return {
        col_name: ColumnQuantiles(
            count,
            tuple(
                brackets[col_name, percent].low if count else None
                for percent in percents
            ),
        )
        for col_name, count in counts.items()
    }


def _narrow_brackets(df: DataFrame, brackets: _Brackets) -> _Brackets:
    """Split each bracket into equal-width buckets and keep the one containing the target rank."""
    stack_args = []
    for search_id, ((col_name, _), (low, high, _)) in enumerate(brackets.items()):
        value = f"double({quoted(col_name)})"
        bucket = (
            f"floor(({value} - {low!r}D) / {high - low!r}D * {_REFINEMENT_BUCKETS})"
        )
        stack_args.append(
            f"{search_id}, {value}, CASE WHEN {value} BETWEEN {low!r}D AND {high!r}D THEN {bucket} END"
        )
    bucketed_df = df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (search, value, bucket)"
    )
    ranks_sql = ", ".join(f"{bracket.rank}L" for bracket in brackets.values())
    target_buckets_df = (
        _histogram(bucketed_df.where("bucket IS NOT NULL"), "bucket")
        .selectExpr("*", f"array({ranks_sql})[search] - below AS rank")
        .where("rank BETWEEN 1 AND copies")
    )
    narrowed = {
        bucket.search: _Bracket(bucket.low, bucket.high, bucket.rank)
        for bucket in target_buckets_df.collect()
    }
    return {target: narrowed[search_id] for search_id, target in enumerate(brackets)}


def _histogram(df: DataFrame, *bucket_cols: str) -> DataFrame:
    """Return the value range, count, preceding cumulative count and overall count for each search and bucket."""
    window_prefix = (
        "PARTITION BY search ORDER BY low ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return (
        df.groupBy("search", *bucket_cols)
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
        .selectExpr(
            "*",
            f"sum(copies) OVER ({window_prefix} CURRENT ROW) - copies AS below",
            f"sum(copies) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS value_count",
        )
    )


def _rank_sql(percent: int) -> str:
    if not 0 < percent <= 100:
        raise ValueError(f"a percentile must be from 1 to 100, not {percent}")
    return f"(value_count * {percent} + 99) div 100"


def group_sorted_values(
    df: DataFrame, keys: Sequence[str], largest: int | None = None
) -> Groups:
    """Group rows by `keys` in ascending order of `value`, which must not be null."""
    return Groups.of(df, keys, ["value"], largest)


def rank_values(groups: Groups) -> Groups:
    """Rank values within groups ordered by `value`. Supports any number and size of groups.

    Each row represents `copies` equal values (1 if the column is absent). Their ranks start at
    `below + 1`, out of the group's `value_count`.
    """
    counted_groups = groups.transform(
        lambda df: _with_default_copies(df).select(*groups.keys, "value", "copies"),
        hot_step=lambda df: value_counts(df, groups.keys),
    )
    return counted_groups.sum_before({"below": "copies"}).aggregate(
        {"value_count": "sum(copies)"}
    )


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct `value`, with its frequency in `copies`."""
    return (
        _with_default_copies(df)
        .groupBy(*keys, "value")
        .agg(F.expr("sum(copies) AS copies"))
    )


def percentile(percent: int) -> Column:
    """Return an aggregate expression that selects a percentile from a group ranked by `rank_values`."""
    return F.expr(
        f"min(CASE WHEN below + copies >= {_rank_sql(percent)} THEN value END)"
    )


def _with_default_copies(df: DataFrame) -> DataFrame:
    return df if "copies" in df.columns else df.selectExpr("*", "1L AS copies")
