"""Tests for daily summaries, null profiling and anomaly detection rules."""

import math
import random
import statistics
from decimal import Decimal

import pytest

from tests.building import (
    START,
    make_df,
    hour,
    make_power_df,
    make_power_series,
    make_stored_row,
)
from tests.comparing import assert_rows_equal, collect_column, collect_sorted_rows
from tsquality import POWER, AnomalyRule
from tsquality.operators.anomalies import (
    sigma_clip_by_day,
    flag_rolling_anomalies,
    flag_by_summaries,
    flag_daily_anomalies,
)
from tsquality.operators.keys import group_by_series
from tsquality.operators.profile import (
    count_nulls,
    profile_nulls,
    require_row_counts_match,
)
from tsquality.operators.summary import summarise_days
from tsquality.plans.anomalies import anomaly_flags
from tsquality.plans.summaries import daily_summary
from tsquality.sources.layouts import SERIES_LAYOUT, SUMMARIES_LAYOUT

DAY_ONE, DAY_TWO = START.date(), hour(24).date()


def get_flagged_hours(df) -> list[int]:
    return [
        hour_offset
        for hour_offset, is_anomaly in enumerate(collect_column(df, "is_anomaly"))
        if is_anomaly
    ]


def test_days_are_summarised_in_utc(spark):
    df = make_power_df(
        spark,
        [
            (1, 0, 1.0),
            (1, 23.9, 3.0),
            (1, 24, 5.0),
            (2, 0, None),
            *[(3, 1, 4294967295.1)] * 7,
        ],
    )
    assert_rows_equal(
        summarise_days(df, POWER, "power_output"),
        [
            (1, DAY_ONE, 1, 3, 2, math.sqrt(2)),
            (1, DAY_TWO, 5, 5, 5, None),
            (2, DAY_ONE, None, None, None, None),
            (3, DAY_ONE, 4294967295.1, 4294967295.1, 4294967295.1, 0),
        ],
    )


def test_target_column_determines_output_column_names(spark, odd_dir):
    assert daily_summary(spark, odd_dir, "wind_speed").columns[2:4] == [
        "min_wind_speed",
        "max_wind_speed",
    ]
    flagged_df = anomaly_flags(
        spark, odd_dir, AnomalyRule("wind_speed", factor=1.5, flag="gust")
    )
    assert flagged_df.columns == ["turbine_id", "ts", "wind_speed", "gust"]
    assert not flagged_df.where("gust").isEmpty()


def test_nulls_are_counted_separately_from_nan(spark):
    df = make_power_df(
        spark, [(1, None, math.nan), (None, None, -math.inf), (1, 0, None)]
    )
    assert count_nulls(df) == 4
    assert count_nulls(df.limit(0)) == 0
    expected = [
        ("power_output", 3, 1, 2),
        ("total", 9, 4, 2),
        ("ts", 3, 2, 0),
        ("turbine_id", 3, 1, 0),
    ]
    assert collect_sorted_rows(profile_nulls(df)) == expected


def test_row_count_mismatch_raises():
    require_row_counts_match(5, kept=3, dropped=2)
    with pytest.raises(RuntimeError):
        require_row_counts_match(5, kept=3, dropped=1)


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (AnomalyRule(), [20]),
        (AnomalyRule(side="low"), [21]),
        (AnomalyRule(side="both"), [20, 21]),
        (AnomalyRule(side="both", factor=3.5), []),
    ],
)
def test_side_and_factor_are_configurable(spark, rule, expected):
    assert (
        get_flagged_hours(
            flag_daily_anomalies(
                make_power_series(spark, [5] * 20 + [9, 1]), POWER, rule
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "settings", [{"side": "up"}, {"factor": 0}, {"factor": math.nan}]
)
def test_invalid_rule_is_rejected(settings):
    with pytest.raises(ValueError):
        AnomalyRule(**settings)


def test_short_constant_and_all_null_days_are_not_flagged(session):
    df = make_power_series(
        session,
        [0, 0, 0, 0, 1000],
        [4294967295.1] * 24,
        [7],
        [None, None],
        [0, 0, 0, 0, 0, 1000],
    )
    assert collect_column(
        flag_daily_anomalies(group_by_series(df, POWER), POWER), "is_anomaly"
    ) == [False] * 37 + [True]


def test_flag_by_summaries_uses_exact_comparison(session):
    readings = [
        (1, 0, "0.70"),
        (1, 1, "0.71"),
        (1, 2, None),
        (1, 24, "99"),
        (2, 0, "99"),
    ]
    series_df = make_df(
        session,
        SERIES_LAYOUT.columns,
        [make_stored_row(*row, flag=True) for row in readings],
    )
    summary_rows = [
        (1, DAY_ONE, None, None, Decimal("0.1"), Decimal("0.3")),
        (1, DAY_TWO, None, None, Decimal("1"), None),
    ]
    flagged_df = flag_by_summaries(
        series_df, make_df(session, SUMMARIES_LAYOUT.columns, summary_rows), POWER
    )
    assert flagged_df.columns == series_df.columns
    assert collect_column(flagged_df, "is_anomaly") == [
        False,
        True,
        False,
        False,
        False,
    ]


def test_sigma_clipping_detects_masked_anomalies(session):
    df = make_power_series(session, [1, 2] * 10 + [10, 100, 1000])
    assert get_flagged_hours(flag_daily_anomalies(df, POWER)) == [22]
    assert [row[2:4] for row in collect_sorted_rows(sigma_clip_by_day(df, POWER))] == [
        (10, 3),
        (100, 2),
        (1000, 1),
    ]


def test_rolling_baseline_matches_python_reference(session):
    rng = random.Random(8)
    readings = {
        quarter_hour / 4: rng.expovariate(1)
        for quarter_hour in sorted(rng.sample(range(300), 150))
    }
    readings |= dict.fromkeys(range(200, 230), 1e8 + 0.1)
    expected = []
    for offset, value in readings.items():
        baseline = [
            prior_value
            for prior_offset, prior_value in readings.items()
            if offset - 24 <= prior_offset < offset
        ]
        mean = statistics.mean(baseline) if baseline else None
        is_anomaly = (
            len(baseline) > 1 and value > mean + 2 * statistics.stdev(baseline) + 1e-9
        )
        expected.append((1, hour(offset), value, len(baseline), mean, is_anomaly))
    df = make_power_df(
        session, [(1, *reading) for reading in readings.items()] + [(1, 199, None)]
    )
    assert_rows_equal(flag_rolling_anomalies(df, POWER), expected)
