"""Minimum, maximum, mean and sample standard deviation per series and UTC day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsquality.functions.names import quoted
from tsquality.functions.time import utc_date
from tsquality.series import SeriesSpec

DATE_COL = "stat_date"
STATISTICS = ("min", "max", "avg", "stddev")


def statistic_names(target_col: str) -> list[str]:
    """Return the column names of the four summary statistics for `target_col`."""
    return [f"{statistic}_{target_col}" for statistic in STATISTICS]


def sample_stddev(target_col: str) -> Column:
    """Return the sample standard deviation: null for one value, exactly 0 for identical values of any magnitude."""
    value = f"double({quoted(target_col)})"
    return F.expr(
        f"if(count({value}) > 1 AND min({value}) = max({value}), 0D, stddev({value}))"
    )


def summary_aggregates(target_col: str) -> list[Column]:
    """Return aliased min, max, avg and stddev expressions for `target_col`."""
    value = F.expr(f"double({quoted(target_col)})")
    aggregates = (F.min(value), F.max(value), F.avg(value), sample_stddev(target_col))
    return [
        aggregate.alias(name)
        for aggregate, name in zip(aggregates, statistic_names(target_col))
    ]


def with_date(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Add the UTC date of each row's timestamp as `stat_date`."""
    return df.withColumn(DATE_COL, utc_date(spec.time))


def summarise_days(
    df: DataFrame, spec: SeriesSpec, target_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per series and `stat_date` with any extra `aggregates` and the statistics of `target_col`."""
    return (
        with_date(df, spec)
        .groupBy(*spec.keys, DATE_COL)
        .agg(*aggregates, *summary_aggregates(target_col))
    )
