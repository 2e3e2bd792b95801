"""Tests for the physical plan properties that determine how the queries scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tsquality.plans.catalog import all_queries


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [
        "anomaly_episodes",
        "anomaly_flags",
        "anomaly_flags_two_sided",
        "clean_series_lineage",
        "coverage_approx",
        "daily_completeness",
        "daily_summary",
        "hourly_grid",
        "hourly_resample",
        "interpolate_readings",
        "interpolate_to_clock_hours",
        "key_violations",
        "null_run_columns",
        "sigma_clipped_anomalies",
        "stuck_sensor_runs",
        "summary_rollup",
        "wind_rose",
    ],
)
def test_plan_has_one_shuffle_and_no_python_udfs(spark, odd_dir, capsys, name):
    plan = get_query_plan(all_queries()[name](spark, odd_dir), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["anomaly_flags", "hourly_grid", "interpolate_readings", "null_run_columns"]
)
def test_deduplication_and_windows_share_one_sort(spark, odd_dir, capsys, name):
    plan = get_query_plan(all_queries()[name](spark, odd_dir), capsys)
    assert len(re.findall(r"^\(\d+\) Sort", plan, re.MULTILINE)) == 1


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, odd_dir, capsys):
    plan = get_query_plan(all_queries()["anomaly_flags"](spark, odd_dir), capsys)
    assert (
        "ReadSchema: struct<reading_id:bigint,ts:timestamp,turbine_id:bigint,power_output:double>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(turbine_id), IsNotNull(ts)]" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, capsys):
    assert "row_number(), 10, Partial" in get_query_plan(
        all_queries()["top_anomalous_turbines"](spark, odd_dir), capsys
    )
