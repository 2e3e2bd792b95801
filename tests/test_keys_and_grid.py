"""Tests for null and duplicate keys, watermarks, and time grid alignment."""

import math
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.building import make_df, hour, messages, make_power_df
from tests.comparing import assert_rows_equal, collect_column, collect_sorted_rows
from tsquality import POWER, TURBINES, SeriesSpec
from tsquality.operators.grid import align_to_grid, find_off_grid_rows, resample
from tsquality.operators.incremental import (
    filter_after_watermarks,
    find_late_rows,
    compute_watermarks,
)
from tsquality.operators.joins import Lookup
from tsquality.operators.keys import (
    MERGE_AVG,
    DuplicateKeyError,
    group_by_series,
    find_key_conflicts,
    require_unique,
    find_null_key_rows,
)
from tsquality.plans.audits import key_violations
from tsquality.sources.messages import group_latest_by_turbine


@pytest.mark.parametrize(
    "change",
    [
        {"keys": ()},
        {"step": timedelta(0)},
        {"values": ("ts",)},
        {"time": "two words"},
        {"time": "_at"},
    ],
)
def test_rejects_invalid_spec(change):
    with pytest.raises(ValueError):
        replace(TURBINES, **change)


def test_deduplication_keeps_latest_version_even_if_null(session):
    df = messages(
        session,
        (3, 1, 0, None),
        (1, 1, 0, 5.0),
        (2, 1, 1, 6.0),
        *[(4, 1, 1, 7.0)] * 9,
        (5, None, 1, 8.0),
    )
    assert collect_sorted_rows(group_latest_by_turbine(df, POWER).rows) == [
        (1, hour(0), None),
        (1, hour(1), 7.0),
    ]


def test_merge_avg_includes_duplicates_and_ignores_nulls(session):
    df = make_power_df(
        session, [(1, 0, 1.0), (1, 0, 1.0), (1, 0, 4.0), (1, 0, None), (1, 1, None)]
    )
    assert collect_column(
        group_by_series(df, POWER, MERGE_AVG).rows, "power_output"
    ) == [2.0, None]


def test_null_key_rows_are_labeled_with_reason(spark):
    df = make_power_df(
        spark, [(1, 0, 1.0), (None, 0, 1.0), (1, None, 1.0), (None, None, 1.0)]
    )
    assert collect_column(find_null_key_rows(df, POWER), "reason") == [
        "missing_ts",
        "missing_turbine_id",
        "missing_turbine_id",
    ]


def test_key_conflicts_distinguish_null_from_nan_but_not_signed_zeros(session):
    versions = [
        (1, 1, 0, 0.0),
        (2, 1, 0, -0.0),
        (3, 1, 1, None),
        (4, 1, 1, math.nan),
        (5, 1, 2, 1.0),
    ]
    df = messages(session, *versions, (4, 1, 1, math.nan))
    assert collect_sorted_rows(find_key_conflicts(df, TURBINES, "reading_id")) == [
        (1, hour(0), 2, 2, 1),
        (1, hour(1), 3, 2, 2),
    ]


def test_strict_mode_raises_on_duplicate_keys(spark, odd_dir):
    require_unique(make_power_df(spark, [(1, 0, 1.0), (2, 0, 1.0)]), POWER.identity)
    with pytest.raises(DuplicateKeyError, match="turbine_id"):
        key_violations(spark, odd_dir, strict=True)


def test_only_rows_strictly_after_watermark_are_new(session):
    stored_df = make_power_df(session, [(1, 0, 1.0), (1, 2, None)])
    watermarks = Lookup.of(compute_watermarks(stored_df, POWER), POWER.keys)
    assert collect_sorted_rows(watermarks.rows) == [(1, hour(2))]
    keys = [(1, 1), (1, 2), (1, 3), (1, None), (2, 0), (2, None), (None, 0)]
    incoming_df = make_power_df(
        session, [(*key, float(i)) for i, key in enumerate(keys)]
    )
    assert collect_column(
        filter_after_watermarks(incoming_df, watermarks, POWER), "power_output"
    ) == [2, 4, 5, 6]
    assert collect_column(
        find_late_rows(incoming_df, watermarks, POWER), "power_output"
    ) == [0, 1]


def test_grid_adds_missing_hours_within_series_bounds(session):
    df = make_power_df(
        session, [(1, 0, 1.0), (1, 1, None), (1, 4, 2.0), (1, 5, 3.0), (2, 9, 4.0)]
    )
    grid_df = align_to_grid(df, POWER)
    assert collect_column(grid_df, "ts") == [*map(hour, range(6)), hour(9)]
    assert collect_column(grid_df, "power_output") == [1, None, None, None, 2, 3, 4]
    assert collect_column(grid_df, "observed") == [
        True,
        True,
        False,
        False,
        True,
        True,
        True,
    ]


def test_grid_is_anchored_at_first_reading(session):
    df = make_power_df(
        session, [(1, 0.25, 1.0), (1, 1.5, 2.0), (1, 1.75, 2.0), (1, 2, 3.0)]
    )
    assert collect_sorted_rows(align_to_grid(df, POWER)) == [
        (1, hour(0.25), 1.0, True),
        (1, hour(1.25), None, False),
    ]
    assert collect_column(
        find_off_grid_rows(df, POWER), "offset_micros div 60000000"
    ) == [15, 30, 45]


def test_multi_year_gap_generates_each_step_once(spark):
    grid_df = align_to_grid(
        make_power_df(spark, [(1, 0, 1.0), (1, 30_000, 2.0)]), POWER
    )
    assert collect_column(grid_df, "ts") == [*map(hour, range(30_001))]


def test_resample_accounts_for_every_reading(session):
    df = make_power_df(
        session, [(1, 0.25, 1.0), (1, 0.5, 3.0), (1, 0.75, None), (1, 2, 5.0)]
    )
    assert_rows_equal(
        resample(df, POWER),
        [(1, hour(0), 2, 3), (1, hour(1), None, 0), (1, hour(2), 5, 1)],
    )


def test_keys_and_step_are_configurable(spark):
    spec = SeriesSpec(
        keys=("site", "sensor"),
        time="timestamp",
        values=("level",),
        step=timedelta(minutes=15),
    )
    df = make_df(
        spark,
        "site string, sensor int, timestamp timestamp, level int",
        [("a", 1, hour(0), 1), ("a", 1, hour(0.5), 3), ("a", 2, hour(1), 9)],
    )
    assert [row[1:4] for row in collect_sorted_rows(align_to_grid(df, spec))] == [
        (1, hour(0), 1),
        (1, hour(0.25), None),
        (1, hour(0.5), 3),
        (2, hour(1), 9),
    ]


def test_multi_century_gap_is_fully_generated_across_partitions(spark):
    last_hour = 300 * 8766
    grid_df = align_to_grid(
        make_power_df(spark, [(1, 0, 1.0), (1, last_hour, 2.0)]), POWER
    )
    hour_offset_sql = (
        f"(unix_seconds(ts) - unix_seconds(TIMESTAMP '{hour(0)}Z')) div 3600"
    )
    partition_stats = (
        grid_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum(F.expr(hour_offset_sql)))
        .collect()
    )
    _, row_counts, offset_sums = zip(*partition_stats)
    assert (sum(row_counts), sum(offset_sums)) == (
        last_hour + 1,
        last_hour * (last_hour + 1) // 2,
    )
    assert max(row_counts) < last_hour / 4
