"""Tests that evaluate the models on holdout data or against simple baselines."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import make_df, hour, make_power_series
from tests.comparing import (
    assert_rows_equal,
    assert_results_equal,
    to_pandas_df,
    collect_sorted_rows,
    run_sql,
)
from tsquality.models.clusters import cluster_turbines
from tsquality.models.drift import estimate_wind_drift
from tsquality.models.forecast import forecast_next_hour
from tsquality.models.holdout import holdout_start
from tsquality.models.offsets import WIND_SPEC, fit_offsets
from tsquality.models.outages import impute_outages
from tsquality.models.power_model import predict_power
from tsquality.models.weather_groups import learn_weather_groups
from tsquality.plans import models
from tsquality.plans.inputs import read_readings_without_outliers
from tsquality.plans.inputs_sql import READINGS_CTES, fenced
from tsquality.series import WIND_AND_POWER
from tsquality.workspace import materialize

WIND_POWER_SCHEMA = (
    "turbine_id bigint, ts timestamp, wind_speed double, power_output double"
)
PERCENTILE_COLUMNS = ["p25", "p50", "p75", "p90"]


@pytest.fixture(params=["sf0.001", "sf0.01"])
def data_dir(request, data_root) -> str:
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def sample_readings(spark, sample_dir):
    return read_readings_without_outliers(spark, sample_dir, WIND_AND_POWER)


def load_inlier_readings(data_dir: str) -> pd.DataFrame:
    """Load the readings within the outlier fences and flag the holdout period as `is_test`."""
    readings_pdf = to_pandas_df(
        run_sql(
            f"WITH {READINGS_CTES}, {fenced('readings')} SELECT * FROM fenced", data_dir
        )
    )
    return readings_pdf.assign(
        is_test=readings_pdf.ts
        >= readings_pdf.ts.max().normalize() - pd.Timedelta(days=6)
    )


def with_increased_power(readings_df, start_ts):
    return readings_df.withColumn(
        "power_output",
        F.col("power_output") + F.when(F.col("ts") >= start_ts, 9).otherwise(0),
    )


def test_power_model_outperforms_bin_mean_baseline(spark, data_dir):
    readings_pdf = load_inlier_readings(data_dir).dropna(subset="wind_speed")
    readings_pdf["speed_bin"] = np.floor(readings_pdf.wind_speed)
    training_power = readings_pdf.power_output.where(~readings_pdf.is_test)
    turbine_means = training_power.groupby(
        [readings_pdf.turbine_id, readings_pdf.speed_bin]
    ).transform("mean")
    fleet_means = training_power.groupby(readings_pdf.speed_bin).transform("mean")
    readings_pdf["baseline"] = turbine_means.fillna(fleet_means).fillna(
        training_power.mean()
    )
    result_pdf = to_pandas_df(models.power_model_fill(spark, data_dir))
    joined_pdf = result_pdf.merge(
        readings_pdf[readings_pdf.is_test],
        on=["turbine_id", "ts", "wind_speed", "power_output"],
        validate="1:1",
    )
    assert len(joined_pdf) == len(result_pdf) == readings_pdf.is_test.sum()
    assert np.isfinite(joined_pdf.predicted_power).all()
    mae = (
        joined_pdf[["predicted_power", "baseline"]]
        .sub(joined_pdf.power_output, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_power < mae.baseline


def test_holdout_power_does_not_leak_into_training(sample_readings):
    holdout_ts = holdout_start(sample_readings)
    perturbed_df = with_increased_power(sample_readings, holdout_ts)
    original_result = predict_power(sample_readings, holdout_ts)
    perturbed_result = predict_power(perturbed_df, holdout_ts)
    assert_results_equal(
        perturbed_result.rows.drop("power_output"),
        original_result.rows.drop("power_output"),
    )
    assert 0 < original_result.model_error < original_result.baseline_error


def test_unseen_turbines_and_speeds_fall_back_to_fleet_estimates(session):
    rows = [
        (1, hour(0), 5.5, 1.0),
        (1, hour(1), 9.5, 3.0),
        (2, hour(400), 5.5, None),
        (2, hour(401), 20.0, None),
    ]
    readings_df = make_df(
        session, WIND_POWER_SCHEMA, [*rows, (2, hour(402), None, 1.0)]
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(
            predict_power(readings_df, holdout_start(readings_df)).rows
        )
    ] == [1, 2]
    holdout_only_df = readings_df.where("turbine_id = 2")
    assert [
        row[-1]
        for row in collect_sorted_rows(
            predict_power(holdout_only_df, holdout_start(holdout_only_df)).rows
        )
    ] == [None, None]


def test_forecast_is_no_worse_than_previous_hour_baseline(spark, data_dir):
    readings_pdf = load_inlier_readings(data_dir).dropna(subset="power_output")
    hourly_power = readings_pdf.groupby(
        ["turbine_id", readings_pdf.ts.dt.floor("h").rename("hour_ts"), "is_test"]
    ).power_output.mean()
    hourly_power = hourly_power.reset_index()
    lagged_power = hourly_power.assign(
        hour_ts=hourly_power.hour_ts + pd.Timedelta(hours=1)
    )
    expected_pdf = hourly_power[hourly_power.is_test].merge(
        lagged_power, on=["turbine_id", "hour_ts"], suffixes=("", "_before")
    )
    result_pdf = to_pandas_df(models.power_forecast(spark, data_dir))
    joined_pdf = result_pdf.merge(
        expected_pdf, on=["turbine_id", "hour_ts"], validate="1:1"
    )
    assert len(joined_pdf) == len(result_pdf) == len(expected_pdf)
    assert np.allclose(
        joined_pdf[["actual_power", "previous_power"]],
        joined_pdf[["power_output", "power_output_before"]],
    )
    assert np.isfinite(joined_pdf.predicted_power).all()
    mse = (
        joined_pdf[["predicted_power", "previous_power"]]
        .sub(joined_pdf.actual_power, axis=0)
        .pow(2)
        .mean()
    )
    assert mse.predicted_power <= mse.previous_power


def test_forecast_has_no_lookahead(sample_readings):
    holdout_ts = holdout_start(sample_readings)
    cutoff_ts = holdout_ts + F.expr("INTERVAL 50 HOURS")
    perturbed_df = with_increased_power(sample_readings, cutoff_ts)
    expected_df, actual_df = (
        forecast_next_hour(df, holdout_ts).rows.drop("actual_power")
        for df in (sample_readings, perturbed_df)
    )
    assert_results_equal(
        actual_df.where(F.col("hour_ts") <= cutoff_ts),
        expected_df.where(F.col("hour_ts") <= cutoff_ts),
    )


def test_cluster_inertia_is_no_worse_than_equal_size_split(spark, data_dir):
    power_by_turbine = (
        load_inlier_readings(data_dir)
        .dropna(subset="power_output")
        .groupby("turbine_id")
        .power_output
    )
    features = {
        turbine: np.percentile(power, [25, 50, 75, 90], method="inverted_cdf")
        for turbine, power in power_by_turbine
    }
    result_pdf = to_pandas_df(models.turbine_clusters(spark, data_dir)).sort_values(
        ["p75", "turbine_id"]
    )
    assert len(result_pdf) == len(features)
    assert np.array_equal(
        result_pdf[PERCENTILE_COLUMNS],
        [features[turbine] for turbine in result_pdf.turbine_id],
    )
    assert set(result_pdf.cluster_id) == {0, 1, 2, 3}

    def compute_squared_distances(labels) -> pd.Series:
        return (
            (
                result_pdf[PERCENTILE_COLUMNS]
                - result_pdf[PERCENTILE_COLUMNS].groupby(labels).transform("mean")
            )
            ** 2
        ).sum(axis=1)

    baseline_labels = np.concatenate(
        [
            [label] * len(chunk)
            for label, chunk in enumerate(np.array_split(result_pdf.index, 4))
        ]
    )
    assert np.allclose(
        result_pdf.distance**2, compute_squared_distances(result_pdf.cluster_id)
    )
    assert (result_pdf.distance**2).sum() <= compute_squared_distances(
        baseline_labels
    ).sum() + 1e-9


@pytest.mark.parametrize(
    ("levels", "groups"),
    [([1], 1), ([1] * 9, 1), ([1, 2, 2], 2), ([1] * 20 + [2, 3, 4], 4)],
)
def test_cluster_count_is_limited_by_distinct_points(session, levels, groups):
    result_pdf = to_pandas_df(
        cluster_turbines(
            make_power_series(session, *([level] for level in levels), [None])
        )
    )
    assert len(result_pdf) == len(levels)
    assert result_pdf.cluster_id.nunique() == groups
    assert np.allclose(result_pdf.distance, 0)


def test_fit_offsets_handles_clock_error_spanning_centuries(session):
    wind_readings = [
        (1, 0, 5.0),
        (2, 0, 7.0),
        (1, 8_000_000, 9.0),
        (2, 8_000_000, 11.0),
    ]
    readings_df = make_df(
        session,
        WIND_POWER_SCHEMA,
        [
            (turbine, hour(hour_offset), speed, None)
            for turbine, hour_offset, speed in wind_readings
        ],
    )
    assert_rows_equal(
        fit_offsets(readings_df.select(*WIND_SPEC.columns), sweeps=2),
        [(1, 2, -1, 0), (2, 2, 1, 0)],
    )


def test_declining_sensor_readings_give_negative_drift(spark):
    drifting_rows = [
        (1, hour(24 * day + hour_of_day), 6 + hour_of_day - day / 4, 1.0 + hour_of_day)
        for day in (0, 1, 4)
        for hour_of_day in range(3)
    ]
    edge_case_rows = [
        (2, hour(0), 6.0, 1.0),
        (3, hour(0), 6.0, 0.0),
        (1, hour(200), None, 1.0),
    ]
    assert_rows_equal(
        estimate_wind_drift(
            make_df(spark, WIND_POWER_SCHEMA, drifting_rows + edge_case_rows)
        ),
        [(1, 3, -0.25), (2, 1, None)],
    )


@pytest.fixture(scope="module")
def crowded_fleet(spark):
    """Return the learned weather groups and the wind series of a synthetic fleet.

    The fleet has a four-turbine site whose last turbine reports every fourth hour, a chain of
    six turbines correlated with their neighbours, and 400 uncorrelated turbines.
    """
    rng = np.random.default_rng(12)

    def generate_wind():
        return np.convolve(rng.normal(size=731), np.ones(12), "valid") / 2

    site_wind = generate_wind()
    components = [generate_wind() for _ in range(13)]
    wind_by_turbine = {
        1000 + member: site_wind + rng.normal(scale=0.15, size=720)
        for member in range(4)
    }
    # Adjacent turbines in the chain share seven of their eight components; the two ends share only three.
    wind_by_turbine |= {2000 + i: sum(components[i : i + 8]) for i in range(6)}
    wind_by_turbine |= {turbine: generate_wind() for turbine in range(400)}
    rows = [
        (
            turbine,
            hour(hour_offset),
            20 + speed,
            None if turbine == 1000 and 100 <= hour_offset < 150 else 10 + speed / 2,
        )
        for turbine, speeds in wind_by_turbine.items()
        for hour_offset, speed in enumerate(speeds)
        if turbine != 1003 or hour_offset % 4 == 0
    ]
    return (
        learn_weather_groups(materialize(make_df(spark, WIND_POWER_SCHEMA, rows))),
        wind_by_turbine,
    )


def test_weather_groups_recover_sites_and_chains_among_uncorrelated_turbines(
    crowded_fleet,
):
    groups, wind_by_turbine = crowded_fleet
    actual_groups = sorted(
        sorted(turbines)
        for _, turbines in to_pandas_df(groups.turbines)
        .groupby("weather_group")
        .turbine_id
    )
    assert np.corrcoef(wind_by_turbine[2000], wind_by_turbine[2005])[0, 1] < 0.6
    assert actual_groups == [[1000, 1001, 1002, 1003], list(range(2000, 2006))]


def test_history_stores_one_row_per_turbine_and_three_day_period(crowded_fleet):
    groups, wind_by_turbine = crowded_fleet
    assert groups.history.periods.count() <= len(wind_by_turbine) * (720 // 72 + 1)
    sparse_df = groups.history.series("wind_speed").rows.where("turbine_id = 1003")
    assert_rows_equal(
        sparse_df,
        [
            (1003, hour(hour_offset), 20 + wind_by_turbine[1003][hour_offset])
            for hour_offset in range(0, 720, 4)
        ],
    )


def test_outage_imputation_plan_avoids_window_sort(crowded_fleet, capsys):
    impute_outages(crowded_fleet[0]).explain()
    assert "Window" not in capsys.readouterr().out


def test_imputes_power_only_outage(crowded_fleet):
    groups, wind_by_turbine = crowded_fleet
    imputed_pdf = to_pandas_df(impute_outages(groups)).sort_values("hour_ts")
    outages_pdf = imputed_pdf[
        ["turbine_id", "measure_name", "gap_hours", "method"]
    ].drop_duplicates()
    assert outages_pdf.values.tolist() == [[1000, "power_output", 50, "weather_group"]]
    assert np.allclose(
        imputed_pdf.estimate, 10 + wind_by_turbine[1000][100:150] / 2, atol=0.4
    )


def test_unmatched_turbines_get_singleton_groups(spark, odd_dir):
    groups_pdf = to_pandas_df(models.weather_groups(spark, odd_dir))
    assert sorted(groups_pdf.turbine_id) == [1, 2, 3, 4, 5, 6, 9, 10, 11]
    assert (
        groups_pdf.weather_group == groups_pdf.turbine_id
    ).all() and groups_pdf.correlation.isna().all()


def test_groups_turbines_by_wind_correlation(session):
    rng = np.random.default_rng(11)
    wind_by_site = [
        8 + np.convolve(rng.normal(size=340), np.ones(5), "valid") for _ in range(4)
    ]
    rows = [
        (10 * site + member, hour(hour_offset), speed + rng.normal(scale=0.15), None)
        for site, turbine_count in enumerate([4, 4, 3, 1])
        for member in range(turbine_count)
        for hour_offset, speed in enumerate(wind_by_site[site])
    ]
    members_pdf = to_pandas_df(
        learn_weather_groups(make_df(session, WIND_POWER_SCHEMA, rows)).members.rows
    )
    actual_groups = sorted(
        sorted(turbines)
        for _, turbines in members_pdf.groupby("weather_group").turbine_id
    )
    assert actual_groups == [[0, 1, 2, 3], [10, 11, 12, 13], [20, 21, 22]]


def test_outage_imputation_outperforms_linear_interpolation_on_holdout(
    spark, data_root
):
    readings_df = read_readings_without_outliers(
        spark, str(data_root / "sf0.01"), WIND_AND_POWER
    )
    is_held_out = F.expr("pmod(unix_seconds(ts) div 86400 + turbine_id * 3, 11) = 0")
    imputed_pdf = to_pandas_df(
        impute_outages(learn_weather_groups(readings_df.where(~is_held_out)))
    )
    readings_pdf = (
        to_pandas_df(readings_df.withColumn("held_out", is_held_out))
        .sort_values("ts")
        .set_index("ts")
    )
    for measure in WIND_AND_POWER.values:
        training_values = (
            readings_pdf[measure]
            .where(~readings_pdf.held_out)
            .groupby(readings_pdf.turbine_id.to_numpy())
        )
        readings_pdf[f"{measure}_line"] = training_values.transform(
            lambda series: series.interpolate("time")
        ).to_numpy()
    holdout_pdf = (
        readings_pdf[readings_pdf.held_out].dropna().reset_index(names="hour_ts")
    )
    for measure in WIND_AND_POWER.values:
        joined_pdf = holdout_pdf.merge(
            imputed_pdf[imputed_pdf.measure_name == measure],
            on=["turbine_id", "hour_ts"],
            validate="1:1",
        )
        assert len(joined_pdf) > 2000
        assert (joined_pdf.method == "weather_group").mean() > 0.85
        imputation_mae, interpolation_mae = (
            (joined_pdf[column] - joined_pdf[measure]).abs().mean()
            for column in ("estimate", f"{measure}_line")
        )
        assert imputation_mae < 0.5 * interpolation_mae


@pytest.mark.parametrize(
    "name",
    [
        "power_model_fill",
        "power_forecast",
        "turbine_clusters",
        "long_gap_reconstruction",
    ],
)
def test_splitting_skewed_groups_preserves_model_output_on_edge_cases(
    spark, strained, odd_dir, name
):
    query = getattr(models, name)
    expected_df = query(spark, odd_dir)
    assert not expected_df.isEmpty()
    assert_results_equal(query(strained, odd_dir), expected_df)
