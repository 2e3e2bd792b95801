"""Tests that approximate queries stay within their error bounds, using exact counts and ranks as the reference."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.comparing import to_pandas_df, run_sql
from tsquality.operators.outliers import RANK_ERROR, estimated_fences
from tsquality.plans import audits, cleaning, cleaning_sql, outliers
from tsquality.reports.coverage import estimate_coverage


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def raw(data_dir) -> pd.DataFrame:
    return to_pandas_df(run_sql("SELECT * FROM turbine_readings", data_dir))


def assert_near_rank(estimate: float, values: pd.Series, quantile: float) -> None:
    sorted_values = np.sort(values[np.isfinite(values)])
    min_rank = max(math.floor((quantile - RANK_ERROR) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + RANK_ERROR) * len(sorted_values)), len(sorted_values)
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
    assert estimate in sorted_values


def test_approx_outlier_bounds(spark, data_dir, raw):
    bounds = to_pandas_df(outliers.outlier_bounds_approx(spark, data_dir))
    assert len(bounds) == 3
    for row in bounds.itertuples():
        assert row.value_count == np.isfinite(raw[row.measure_name]).sum()
        assert_near_rank(row.q1, raw[row.measure_name], 0.25)
        assert_near_rank(row.q3, raw[row.measure_name], 0.75)
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert (row.lower_bound, row.upper_bound) == pytest.approx(
            (row.q1 - iqr_margin, row.q3 + iqr_margin)
        )


def test_approx_quartiles_are_within_error_bound_across_many_partitions(spark):
    fence = estimated_fences(spark.range(1, 200_001, numPartitions=300), ["id"])["id"]
    assert (fence.q1, fence.q3) == pytest.approx(
        (50_000, 150_000), abs=RANK_ERROR * 200_000
    )


def test_cleaned_series_is_consistent_with_reported_quartiles(spark, data_dir):
    key_columns = ["turbine_id", "ts"]
    result = (
        to_pandas_df(cleaning.clean_series_approx(spark, data_dir))
        .set_index(key_columns)
        .sort_index()
    )
    raw_power = (
        to_pandas_df(run_sql(cleaning_sql.HOURLY_GRID, data_dir))
        .set_index(key_columns)
        .sort_index()
        .power_output
    )
    pd.testing.assert_series_equal(result.raw_power, raw_power, check_names=False)
    ((q1, q3),) = set(zip(result.q1, result.q3))
    assert_near_rank(q1, raw_power, 0.25)
    assert_near_rank(q3, raw_power, 0.75)
    iqr_margin = 1.5 * (q3 - q1) + 1e-9
    inliers = raw_power.where(raw_power.between(q1 - iqr_margin, q3 + iqr_margin))
    filled = inliers.groupby("turbine_id").transform(
        lambda series: series.interpolate(limit_direction="both")
    )
    pd.testing.assert_series_equal(result.power_output, filled, rtol=1e-9)


def test_quartiles_from_daily_digests(spark, data_dir, raw):
    valid_readings = raw[raw.ts.notna() & np.isfinite(raw.power_output)]
    days = valid_readings.ts.dt.date
    week_starts = days.map(lambda day: day - timedelta(days=day.weekday()))
    period_starts = {
        "day": days,
        "week": week_starts,
        "all": pd.Series(days.min(), days.index),
    }
    values_by_period = {
        (grain, start): values
        for grain in period_starts
        for start, values in valid_readings.power_output.groupby(period_starts[grain])
    }
    result = to_pandas_df(outliers.quantile_rollup_approx(spark, data_dir))
    assert sorted(zip(result.grain, result.period_start)) == sorted(values_by_period)
    for row in result.itertuples():
        values = values_by_period[row.grain, row.period_start]
        assert row.value_count == len(values)
        for estimate, quantile in ((row.q1, 0.25), (row.q2, 0.5), (row.q3, 0.75)):
            assert_near_rank(estimate, values, quantile)


def test_small_fleet_coverage_is_exact(spark, data_dir, raw):
    valid_readings = raw.dropna(subset=["turbine_id", "ts"])
    expected = [
        (
            day,
            len(rows),
            rows.turbine_id.nunique(),
            len(set(zip(rows.turbine_id, rows.ts.dt.hour))),
        )
        for day, rows in valid_readings.groupby(valid_readings.ts.dt.date)
    ]
    assert (
        sorted(
            to_pandas_df(audits.coverage_approx(spark, data_dir)).itertuples(
                index=False
            )
        )
        == expected
    )


def test_large_fleet_coverage_is_within_tolerance_and_ignores_duplicates(spark):
    df = spark.range(300_000).selectExpr(
        "id div 3 AS turbine_id", "timestamp_seconds(id % 3 * 3600) AS ts"
    )
    baseline = estimate_coverage(df).first()
    with_duplicates = estimate_coverage(df.union(df).repartition(5)).first()
    assert (baseline.turbines, baseline.turbine_hours) == pytest.approx(
        (100_000, 300_000), rel=0.05
    )
    assert (with_duplicates.turbines, with_duplicates.turbine_hours) == (
        baseline.turbines,
        baseline.turbine_hours,
    )
