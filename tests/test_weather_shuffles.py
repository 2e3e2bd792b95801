"""Tests that readings are shuffled by turbine once, then only to compare turbines. Wind data is synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import make_df, hour, make_power_series
from tests.comparing import assert_results_equal, collect_sorted_rows
from tsquality.models import weather_groups
from tsquality.operators.grid import average_by_interval
from tsquality.operators.keys import group_by_series
from tsquality.operators.skew import partitioned
from tsquality.plans import inputs
from tsquality.series import POWER


@pytest.fixture
def site(spark):
    """Return 30 days of hourly readings for six turbines with correlated wind speeds."""
    rng = np.random.default_rng(5)
    base_wind_speeds = 8 + np.convolve(rng.normal(size=724), np.ones(5), "valid")
    rows = [
        (turbine, hour(hour_offset), speed + rng.normal(scale=0.3), None)
        for turbine in range(6)
        for hour_offset, speed in enumerate(base_wind_speeds)
    ]
    return make_df(
        spark,
        "turbine_id bigint, ts timestamp, wind_speed double, power_output double",
        rows,
    )


def test_nullify_outliers_grouped_preserves_partitioning(spark, capsys):
    series = inputs.nullify_outliers_grouped(
        group_by_series(make_power_series(spark, [1, 2, 900], [2, 3]), POWER), POWER
    )
    means_df = average_by_interval(series, POWER).rows
    means_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert collect_sorted_rows(means_df) == [
        (1, hour(0), 1),
        (1, hour(1), 2),
        (2, hour(0), 2),
        (2, hour(1), 3),
    ]
    assert spark.sql("SHOW TABLES LIKE 'buckets*'").isEmpty()


def test_hot_series_shares_outlier_fences_and_stays_isolated(strained):
    series = group_by_series(
        make_power_series(strained, [1, 2, 3, None] * 10 + [900], [2, -900]), POWER
    )
    cleaned_series = inputs.nullify_outliers_grouped(series, POWER)
    assert cleaned_series.hot.count() == 41
    assert_results_equal(cleaned_series.rows, inputs.nullify_outliers(series, POWER))


def test_site_readings_are_shuffled_once_to_validate_all_links(
    site, monkeypatch, capsys
):
    shuffled_counts = []

    def partitioned_spy(df, keys, row_count):
        if "host" in keys:
            shuffled_counts.append(df.select(F.sum(F.size("own.offsets"))).first()[0])
        return partitioned(df, keys, row_count)

    monkeypatch.setattr(weather_groups, "partitioned", partitioned_spy)
    groups = weather_groups.learn_weather_groups(site)
    groups.history.series("wind_speed").numbered("number").rows.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert shuffled_counts == [6 * 720]
    assert collect_sorted_rows(
        groups.turbines.select("turbine_id", "weather_group")
    ) == [(turbine, 0) for turbine in range(6)]
