"""Tests for interpolating nulls and missing rows, and for run detection."""

import random
from datetime import timedelta

import numpy as np
import pytest

from tests.building import make_df, hour, make_power_df, make_power_series
from tests.comparing import (
    assert_rows_equal,
    assert_results_equal,
    collect_column,
    collect_sorted_rows,
)
from tsquality import POWER, SeriesSpec
from tsquality.operators.fill import (
    interpolate_gaps,
    interpolate_directions,
    interpolate,
    interpolate_to_clock_steps,
    with_next_reading,
)
from tsquality.operators.runs import (
    merge_consecutive_steps,
    find_constant_runs,
    describe_null_runs,
    merge_periods,
    silent_hours,
)


def test_interpolates_interior_nulls_and_fills_edges_with_nearest_value(session):
    df = make_power_series(
        session,
        [5, None, None, 11, 11, None, 1, None],
        [None, None, 4, None, 8],
        [None, None],
    )
    filled_values = collect_column(interpolate(df, POWER), "power_output")
    assert filled_values == [5, 7, 9, 11, 11, 6, 1, 1, 4, 4, 4, 6, 8, None, None]


def test_interpolation_uses_row_position_not_elapsed_time(spark):
    df = make_power_df(spark, [(1, 0, 0.0), (1, 1, None), (1, 100, 10.0)])
    assert collect_column(interpolate(df, POWER), "power_output") == [0, 5, 10]


def test_interpolation_supports_non_timestamp_order_column(spark):
    df = make_df(
        spark,
        "name string, position int, amount int",
        [("a", 1, 1), ("a", 2, None), ("a", 3, 2)],
    )
    filled_df = interpolate(df, SeriesSpec(("name",), "position", ("amount",)))
    assert collect_sorted_rows(filled_df) == [
        ("a", 1, 1.0),
        ("a", 2, 1.5),
        ("a", 3, 2.0),
    ]


@pytest.mark.parametrize("share_known", [0.02, 0.8])
def test_long_series_interpolation_matches_numpy_and_is_idempotent(
    session, share_known
):
    rng = random.Random(3)
    values = [
        rng.uniform(-9, 9) if rng.random() < share_known else None for _ in range(1500)
    ]
    known_values = {
        index: value for index, value in enumerate(values) if value is not None
    }
    filled_df = interpolate(make_power_series(session, values), POWER)
    assert collect_column(filled_df, "power_output") == pytest.approx(
        np.interp(range(1500), [*known_values], [*known_values.values()])
    )
    assert_results_equal(interpolate(filled_df, POWER), filled_df)


def test_directions_are_interpolated_along_shortest_arc(spark):
    df = make_power_series(
        spark, [350, None, 10], [20, -999, 300], [270, None, 90], [None, 360], [400]
    )
    filled_df = interpolate_directions(df, POWER, "power_output")
    assert collect_column(filled_df, "power_output") == [
        350,
        0,
        10,
        20,
        340,
        300,
        270,
        0,
        90,
        0,
        0,
        None,
    ]
    assert collect_column(filled_df, "int(was_filled)") == [
        0,
        1,
        0,
        0,
        1,
        0,
        0,
        1,
        0,
        1,
        0,
        0,
    ]


def test_gap_interpolation_is_linear_in_time_and_leaves_no_gaps(session):
    df = make_power_df(
        session,
        [(1, 0, 0.0), (1, 2.5, 5.0), (1, 3.5, None), (1, 5.5, 7.0), (2, 9, 1.0)],
    )
    interpolated_df = interpolate_gaps(with_next_reading(df, POWER), POWER)
    assert_rows_equal(
        interpolated_df, [(1, hour(1), 2, 2), (1, hour(2), 4, 2), (1, hour(4.5), 7, 1)]
    )
    assert interpolate_gaps(
        with_next_reading(df.union(interpolated_df.drop("gap_rows")), POWER), POWER
    ).isEmpty()


def test_clock_steps_stay_within_observed_time_range(session):
    df = make_power_df(
        session,
        [(1, 0.5, 1.0), (1, 2.5, 5.0), (1, 2.75, 0.0), (1, 3, 9.0), (2, 0.25, 1.0)],
    )
    assert_rows_equal(
        interpolate_to_clock_steps(with_next_reading(df, POWER), POWER),
        [
            (1, hour(1), 2, hour(0.5), hour(2.5)),
            (1, hour(2), 4, hour(0.5), hour(2.5)),
            (1, hour(3), 9, hour(3), hour(3)),
        ],
    )


def test_null_run_metadata_reproduces_interpolated_values(session):
    runs_df = describe_null_runs(
        make_power_series(session, [None, 2, None, None, 8, 9, None]),
        POWER,
        "power_output",
    )
    assert collect_column(runs_df, "group_identifier") == [1, 2, 3, 3, 4, 4, 5]
    assert collect_column(runs_df, "cum_sum") == [1, 0, 1, 2, 0, 0, 1]
    assert collect_column(runs_df, "prev_value + step * cum_sum") == [
        2,
        2,
        4,
        6,
        8,
        9,
        9,
    ]


def test_null_ends_constant_run(session):
    runs_df = find_constant_runs(
        make_power_series(session, [1, 1, 1, None, 1, 1, 2, 3, 3, None, None]), POWER
    )
    assert [run[2:] for run in collect_sorted_rows(runs_df)] == [
        (hour(0), hour(2), 3, 1),
        (hour(4), hour(5), 2, 1),
        (hour(7), hour(8), 2, 3),
    ]


def test_consecutive_steps_merge_across_midnight(session):
    steps_df = make_power_df(
        session, [(1, hour_offset, 1.0) for hour_offset in (5, 23, 24, 25, 27)]
    )
    runs = [
        run[1:] for run in collect_sorted_rows(merge_consecutive_steps(steps_df, POWER))
    ]
    assert runs == [
        (hour(5), hour(5), 1),
        (hour(23), hour(25), 3),
        (hour(27), hour(27), 1),
    ]


def test_silent_hours_match_gaps_between_reported_hours(spark):
    reported_hours = sorted(
        {*random.Random(4).sample(range(100), 30), *range(120, 168), 240, 263, 264}
    )
    gaps_df = silent_hours(
        make_power_df(
            spark, [(1, hour_offset + 0.5, None) for hour_offset in reported_hours * 2]
        ),
        POWER,
    )
    expected_gaps = [
        range(prev_hour + 1, next_hour)
        for prev_hour, next_hour in zip(reported_hours, reported_hours[1:])
    ]
    assert collect_sorted_rows(gaps_df) == [
        (1, hour(gap[0]), hour(gap[-1]), len(gap)) for gap in expected_gaps if gap
    ]


def test_periods_merge_when_gap_is_at_most_threshold(session):
    intervals = [(0, 10), (0, 10), (2, 3), (11.5, 12), (13.6, 13.6), (30, 31)]
    periods_df = make_df(
        session,
        "key int, start_ts timestamp, end_ts timestamp",
        [(1, *map(hour, interval)) for interval in intervals],
    )
    merged = collect_sorted_rows(
        merge_periods(periods_df, ["key"], timedelta(minutes=90))
    )
    assert merged == [
        (1, hour(0), hour(12)),
        (1, hour(13.6), hour(13.6)),
        (1, hour(30), hour(31)),
    ]
