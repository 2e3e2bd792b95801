"""Tests that compare each exact query with its reference SQL on the sample, edge-case and empty datasets.

The edge-case dataset runs in the `strained` session to also exercise the code paths for very large data.
"""

from __future__ import annotations

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparing import assert_results_equal, run_sql, to_arrow_table
from tsquality.plans.catalog import all_queries

QUERIES = all_queries()
SESSION_FIXTURE_BY_DATASET = {
    "sample_dir": "spark",
    "odd_dir": "strained",
    "empty_dir": "spark",
}

# Approximations and models; other tests check their error bounds.
APPROXIMATE_QUERIES = {
    "clean_series_approx",
    "coverage_approx",
    "long_gap_reconstruction",
    "outlier_bounds_approx",
    "power_forecast",
    "power_model_fill",
    "quantile_rollup_approx",
    "turbine_clusters",
    "weather_groups",
}


def get_reference_sql(query_name: str) -> str:
    return getattr(
        importlib.import_module(f"{QUERIES[query_name].__module__}_sql"),
        query_name.upper(),
    )


@pytest.fixture(scope="module")
def results(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' queries concurrently, since a single query on small data leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(8)

    def submit_query(name: str, tables: str) -> Future:
        session, data_dir = map(
            request.getfixturevalue, (SESSION_FIXTURE_BY_DATASET[tables], tables)
        )
        return pool.submit(lambda: to_arrow_table(QUERIES[name](session, data_dir)))

    yield {
        (case["name"], case["tables"]): submit_query(**case) for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SESSION_FIXTURE_BY_DATASET)
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in APPROXIMATE_QUERIES]
)
def test_query_matches_reference_sql(request, results, name, tables):
    assert_results_equal(
        results[name, tables].result(),
        run_sql(get_reference_sql(name), request.getfixturevalue(tables)),
    )


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", sorted(APPROXIMATE_QUERIES))
def test_approximate_query_handles_empty_input(results, name, tables):
    result = results[name, tables].result()
    if name == "outlier_bounds_approx":
        assert result["value_count"].to_pylist() == [0, 0, 0]
        assert result["lower_bound"].null_count == 3
    else:
        assert result.num_rows == 0
