"""Tests that corpus queries match their reference SQL and handle empty tables."""

from __future__ import annotations

import pytest

from tests.comparing import assert_results_equal, run_sql
from tests.llm.building import EDGE_CASE_DOCUMENTS, generate_text, write_corpus
from tsquality.llm import queries, queries_sql

QUERIES = [
    queries.source_mix,
    queries.language_predictions,
    queries.benchmark_overlap,
    queries.quality_verdicts,
    queries.near_duplicate_groups,
    queries.quality_sample,
    queries.surrogate_texts,
    queries.shard_contents,
]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    repetitive_doc = (1, "a b c\r\na b c\na b c\n\n\n$ | a a a a", "xx", "web")
    benchmark_items = [
        (10, generate_text(909, 12)),
        (9, generate_text(909, 30)),
        (None, "A b"),
        (3, None),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[repetitive_doc, *EDGE_CASE_DOCUMENTS],
        benchmark=benchmark_items,
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP, id="overlap"
        ),
        pytest.param(
            queries.quality_verdicts, queries_sql.BASE_QUALITY_COUNTS, id="quality"
        ),
    ],
)
def test_query_matches_reference_sql(request, spark, query, sql, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(sql, data_dir)
    assert_results_equal(query(spark, data_dir).select(expected.column_names), expected)


@pytest.mark.parametrize("query", QUERIES)
def test_query_handles_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
