"""Tests for exact quantiles, outlier fences, and the cleaning pipeline."""

import math
import random

import pytest

from tests.building import make_df, make_power_df, make_power_series
from tests.comparing import collect_column, collect_sorted_rows
from tsquality import POWER, clean_series
from tsquality.operators.outliers import (
    Fence,
    estimated_fences,
    exact_fences,
    no_fences,
    remove_outliers,
)
from tsquality.operators.quantiles import (
    group_sorted_values,
    column_quantiles,
    percentile,
    rank_values,
)

DISTRIBUTIONS = {
    "sensor": lambda rng: round(rng.uniform(-1, 30), 2),
    "all digits": lambda rng: rng.gauss(5, 0.001),
    "neighbouring doubles": lambda rng: 1e9 + rng.randrange(50) * math.ulp(1e9),
    "tiny": lambda rng: rng.uniform(-1e-300, 1e-300),
    "any size": lambda rng: rng.choice([-1, 1]) * 10 ** rng.uniform(-20, 300),
    "mostly equal": lambda rng: rng.choice([0.0, -0.0, 0.0, 7.0]),
}


def nearest_rank_percentile(values: list[float], percent: int) -> float:
    return sorted(values)[math.ceil(len(values) * percent / 100) - 1]


def test_column_quantiles_are_exact_across_distributions(spark):
    rng = random.Random(5)
    columns = {
        name: [sample(rng) for _ in range(1001)]
        for name, sample in DISTRIBUTIONS.items()
    }
    df = make_df(
        spark,
        dict.fromkeys(columns, "double"),
        [*zip(*columns.values()), [None] * len(columns)],
    )
    percents = (1, 25, 50, 75, 100)
    expected = {
        name: (1001, tuple(nearest_rank_percentile(values, p) for p in percents))
        for name, values in columns.items()
    }
    assert column_quantiles(df, list(columns), percents) == expected


def test_group_percentiles_are_exact(session):
    rng = random.Random(6)
    groups = {
        size: [float(rng.randrange(40)) for _ in range(size)]
        for size in (1, 2, 3, 4, 5, 400)
    }
    df = make_df(
        session,
        "key int, value double",
        [(key, value) for key in groups for value in groups[key]],
    )
    percentiles_df = (
        rank_values(group_sorted_values(df, ["key"]))
        .rows.groupBy("key")
        .agg(*map(percentile, (25, 90)))
    )
    assert collect_sorted_rows(percentiles_df) == [
        (key, nearest_rank_percentile(values, 25), nearest_rank_percentile(values, 90))
        for key, values in groups.items()
    ]


@pytest.mark.parametrize("find_fences", [exact_fences, estimated_fences])
def test_remove_outliers_nulls_only_values_strictly_outside_fences(spark, find_fences):
    df = make_power_series(
        spark, [-5.1, -5, 10, 11, 12, 13], [14, 15, 20, 35, 35.1, None]
    )
    fences = find_fences(df, POWER.values)
    assert fences == {"power_output": Fence(11, 10, 20)}
    cleaned_values = collect_column(remove_outliers(df, fences), "power_output")
    assert cleaned_values == [None, -5, 10, 11, 12, 13, 14, 15, 20, 35, None, None]


@pytest.mark.parametrize("find_fences", [exact_fences, estimated_fences])
def test_fences_from_all_null_column_remove_no_values(spark, find_fences):
    fences = find_fences(make_power_series(spark, [None, None]), POWER.values)
    assert collect_column(
        remove_outliers(make_power_series(spark, [1e300]), fences), "power_output"
    ) == [1e300]


def test_clean_series_reports_lineage_and_stage_counts(session):
    readings = [
        (0, 1.0),
        (1, math.nan),
        (1.5, 9.0),
        (3, 4.0),
        (4, 900.0),
        (5, 2.0),
        (6, 3.0),
        (6, 3.0),
        (None, 1.0),
    ]
    cleaned = clean_series(
        make_power_df(
            session, [*((1, *reading) for reading in readings), (2, 0, None)]
        ),
        POWER,
    )
    assert [row[2:] for row in collect_sorted_rows(cleaned.with_origins())] == [
        (1, "observed"),
        (2, "missing_value"),
        (3, "missing_row"),
        (4, "observed"),
        (3, "outlier"),
        (2, "observed"),
        (3, "observed"),
        (None, "missing_value"),
    ]
    counts_by_stage = {
        stage: tuple(counts)
        for stage, *counts in collect_sorted_rows(cleaned.stage_counts())
    }
    assert counts_by_stage == {
        "input": (8, 2),
        "gridded": (8, 3),
        "outliers_removed": (8, 4),
        "filled": (8, 1),
    }


def test_retained_outliers_are_used_for_interpolation(spark):
    cleaned = clean_series(
        make_power_series(spark, [1, 1, 1, 1, None, 901]), POWER, find_fences=no_fences
    )
    assert collect_column(cleaned.rows, "power_output") == [1, 1, 1, 1, 451, 901]
