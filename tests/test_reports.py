"""Tests that compare reports with hand-computed expected values."""

from statistics import mean, stdev

import pytest

from tests.building import START, make_df, hour, make_power_df, write_snapshot
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tsquality import MEASURES
from tsquality.operators.outliers import exact_fences
from tsquality.plans.outliers import suspected_error_codes
from tsquality.plans.summaries import standstill_losses
from tsquality.reports.coverage import delay_percentiles
from tsquality.reports.distributions import find_recurring_outliers
from tsquality.reports.production import daily_energy, roll_up_power


def test_distinguishes_error_codes_from_coincidentally_repeated_spikes(spark):
    fences = exact_fences(
        make_power_df(spark, [(1, i, i) for i in range(4)]), ["power_output"]
    )
    turbine_count_by_value = {
        **dict.fromkeys(range(50, 70), 9),
        55: 60,
        -77: 4,
        5000: 3,
    }
    outlier_rows = [
        (turbine, 0, value)
        for value, count in turbine_count_by_value.items()
        for turbine in range(count)
    ]
    stuck_sensor_rows = [(1, hour_offset, 800) for hour_offset in range(50)]
    codes_df = find_recurring_outliers(
        make_power_df(spark, outlier_rows + stuck_sensor_rows), fences
    )
    assert collect_sorted_rows(codes_df.select("turbines", "code")) == [
        (4, -77),
        (60, 55),
    ]


def test_largest_sample_has_five_error_codes_per_measure(spark, data_root):
    codes_df = suspected_error_codes(spark, str(data_root / "sf0.1")).select(
        "measure_name", "code"
    )
    expected_codes = (-999, 999, 6553.5, 9999, 4294967295)
    assert collect_sorted_rows(codes_df) == [
        (measure, code) for measure in sorted(MEASURES) for code in expected_codes
    ]


def test_counts_standstills_when_first_reading_is_not_hour_aligned(spark, tmp_path):
    running_rows = [
        (1, 0, 8.0, 1.0),
        (1, 1, 8.2, 2.0),
        (1, 2, 6.0, 0.5),
        (2, 0.25, 6.1, 1.5),
    ]
    standstill_rows = [
        (2, 1, 8.0, 0.0),
        (2, 1.5, 8.4, 0.0),
        (2, 2, 6.0, -0.01),
        (2, 3, 3.5, 0.0),
        (2, 4, 8.0, None),
    ]
    readings = [
        (reading_id, hour(hour_offset), turbine, speed, 180.0, power, hour(30))
        for reading_id, (turbine, hour_offset, speed, power) in enumerate(
            running_rows + standstill_rows
        )
    ]
    losses_df = standstill_losses(
        spark, write_snapshot(tmp_path, turbine_readings=readings)
    )
    assert_rows_equal(losses_df, [(2, START.date(), 3, 2, 1.5 + 1.0)])


def test_delay_is_measured_from_end_of_day_to_first_arrival(spark):
    arrivals = [*enumerate([12, 24, 24.1, 25, 26, 26, 26, 27, 30, 124]), (0, 500)]
    rows = [
        (1, hour(event_hour), hour(arrival_hour))
        for event_hour, arrival_hour in arrivals
    ]
    delays_df = delay_percentiles(
        make_df(spark, "turbine_id bigint, ts timestamp, received_at timestamp", rows)
    )
    assert collect_sorted_rows(delays_df) == [(START.date(), 10, 2, 6, 100, 100)]


def test_daily_energy_interpolates_linearly_across_day_boundaries(spark):
    readings_df = make_power_df(
        spark, [(1, 20.5, 2.0), (1, 22, 0.0), (1, 23, None), (1, 48, 2.6), (2, 0, 1.0)]
    )
    first_day, second_day = (hour(hour_offset).date() for hour_offset in (0, 24))
    assert_rows_equal(
        daily_energy(readings_df),
        [(1, first_day, 3.5, 1.5 + 0.2, 2, 0.2), (1, second_day, 24, 33.6, 24, 33.6)],
    )


def test_rollup_of_unequal_weeks_is_numerically_stable_for_large_values(spark):
    power_by_turbine = {
        1: [99999.01] * 9 + [99999.02, 99999.04],
        2: [6553.51] * 11,
        3: [0.5],
    }
    rows = [
        (turbine, 40 * i, value)
        for turbine, series in power_by_turbine.items()
        for i, value in enumerate(series)
    ]
    totals_df = roll_up_power(make_power_df(spark, rows)).where("week_start IS NULL")
    stats_by_turbine = {row.turbine_id: row for row in totals_df.collect()}
    for turbine, series in {
        1: power_by_turbine[1],
        None: [value for _, _, value in rows],
    }.items():
        expected = (len(series), min(series), max(series), mean(series), stdev(series))
        assert stats_by_turbine[turbine][3:] == pytest.approx(
            expected, rel=1e-12, abs=1e-10
        )
    assert (
        stats_by_turbine[2].stddev_power_output,
        stats_by_turbine[3].stddev_power_output,
    ) == (0, None)
