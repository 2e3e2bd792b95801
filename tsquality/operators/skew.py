"""Data skew detection: finding groups that are too large for a single task.

A group is hot if it exceeds one task's fair share of the rows. Hot groups cannot outnumber
tasks, so any state kept per hot group is bounded by the session's parallelism and
does not grow with the data.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tsquality.functions.names import as_aliased_columns, quoted
from tsquality.workspace import materialize_bucketed, observed

SMALL_GROUP_SETTING = "spark.tsquality.smallGroupRows"
DEFAULT_SMALL_GROUP_ROWS = 100_000

TASK_ROWS_SETTING = "spark.tsquality.taskRows"
DEFAULT_TASK_ROWS = 500_000

# A task processes this many rows in seconds. Groups up to this size are split only if cores would be idle.
_MAX_FAIR_SHARE_ROWS = 1_000_000

_SLICES_PER_TASK = 4


class HotGroups(NamedTuple):
    """A filter `condition` matching rows in hot groups, and the number of `slices` to split them into."""

    condition: Column
    slices: int


class GroupSizes(NamedTuple):
    """The `hot` groups (if any), maximum `extent` and total `row_count`. Defaults apply if counting was skipped."""

    hot: HotGroups | None = None
    extent: int | None = None
    row_count: int = 0


def find_hot_groups(
    df: DataFrame, keys: Sequence[str], largest: int | None = None
) -> HotGroups | None:
    """Return the hot groups detected by `compute_group_sizes`, if any."""
    return compute_group_sizes(df, keys, largest).hot


def compute_group_sizes(
    df: DataFrame,
    keys: Sequence[str],
    largest: int | None = None,
    extent: Column | None = None,
) -> GroupSizes:
    """Count the rows per group and detect hot groups in one pre-aggregated pass.

    `extent` is an additional per-group aggregate. The pass is skipped if `largest`, a known upper bound
    on group size, is small enough. A single integer key is compared directly to allow predicate pushdown.
    Otherwise groups are identified by a hash of their keys; a collision only causes a non-skewed group
    to be treated as hot.
    """
    spark = df.sparkSession
    small_group_threshold = get_small_group_threshold(spark)
    if largest is not None and largest <= small_group_threshold:
        return GroupSizes()
    is_integer_key = len(keys) == 1 and isinstance(
        df.select(*keys).schema[0].dataType, IntegralType
    )
    key_sql = (
        quoted(keys[0])
        if is_integer_key
        else f"xxhash64({', '.join(map(quoted, keys))})"
    )
    aggregates = as_aliased_columns(
        {"size": "count(*)", "extent": "bigint(NULL)" if extent is None else extent}
    )
    sizes_df = df.groupBy(F.expr(f"{key_sql} AS label")).agg(*aggregates)
    observed_df, observation = observed(
        sizes_df, rows="coalesce(sum(size), 0)", extent="max(extent)"
    )
    # There are fewer hot groups than tasks, so taking the top N by size cannot miss any.
    candidates = observed_df.orderBy(F.desc("size")).take(_shuffle_task_count(spark))
    if not candidates:
        return GroupSizes(extent=0)
    metrics = observation.get
    hot_threshold = max(small_group_threshold, _fair_share_rows(spark, metrics["rows"]))
    hot_sizes = {
        group.label: group.size for group in candidates if group.size > hot_threshold
    }
    if not hot_sizes:
        return GroupSizes(None, metrics["extent"], metrics["rows"])
    hot_row_count = sum(hot_sizes.values())
    slice_count = max(
        math.ceil(_SLICES_PER_TASK * hot_row_count / hot_threshold),
        estimate_task_count(spark, hot_row_count),
    )
    return GroupSizes(
        HotGroups(_null_safe_isin(key_sql, hot_sizes), slice_count),
        metrics["extent"],
        metrics["rows"],
    )


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed to sort or aggregate `row_count` rows in memory."""
    return math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )


def is_large(spark: SparkSession, row_count: int) -> bool:
    """Return whether `row_count` rows need more than one task per core."""
    return estimate_task_count(spark, row_count) > spark.sparkContext.defaultParallelism


def partitioned(df: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by `keys` into enough partitions to process `row_count` rows.

    Spark sizes partitions by compressed bytes, but readings take many times more memory when sorted.
    """
    spark = df.sparkSession
    if not is_large(spark, row_count):
        return df.repartition(*keys)
    return df.repartition(_core_aligned_task_count(spark, row_count), *keys)


def materialize_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Materialize `df`, derived from `row_count` rows, bucketed so later operations on `keys` avoid a shuffle.

    Large inputs should already be repartitioned with `partitioned`, so that each task writes one bucket.
    """
    spark = df.sparkSession
    bucket_count = _core_aligned_task_count(spark, row_count)
    return materialize_bucketed(
        df if is_large(spark, row_count) else df.repartition(bucket_count, *keys),
        keys,
        bucket_count,
    )


def get_small_group_threshold(spark: SparkSession) -> int:
    """Return the row count at or below which a group is never split."""
    return int(spark.conf.get(SMALL_GROUP_SETTING, str(DEFAULT_SMALL_GROUP_ROWS)))


def _null_safe_isin(key_sql: str, values: Collection[int | None]) -> Column:
    """Build an IN predicate that is never null, so every row matches either it or its negation."""
    non_null_values = [value for value in values if value is not None]
    condition = F.expr(key_sql).isNotNull() & F.expr(key_sql).isin(non_null_values)
    return condition | F.expr(key_sql).isNull() if None in values else condition


def _core_aligned_task_count(spark: SparkSession, row_count: int) -> int:
    """Round `estimate_task_count` up to a multiple of the core count, with at least one task per core."""
    core_count = spark.sparkContext.defaultParallelism
    return core_count * max(
        math.ceil(estimate_task_count(spark, row_count) / core_count), 1
    )


def _fair_share_rows(spark: SparkSession, row_count: int) -> int:
    rows_per_core = math.ceil(row_count / spark.sparkContext.defaultParallelism)
    return max(
        math.ceil(row_count / _shuffle_task_count(spark)),
        min(rows_per_core, _MAX_FAIR_SHARE_ROWS),
    )


def _shuffle_task_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count or its default parallelism, whichever is greater."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
