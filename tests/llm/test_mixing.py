"""Tests for source mixing: targets match a reference water-filling algorithm, and samples match the targets."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.building import make_df
from tests.comparing import to_pandas_df, collect_sorted_rows
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_extra_columns,
)
from tsquality.llm.mixing import MixRule, cyclic_weights, mix_sources, plan_mix

# Source "b" reaches its cap only after "a" has, and "web" holds most of the rows.
SOURCES = ["a"] * 4 + ["b"] * 95 + ["c"] * 150 + [None] * 30 + ["web"] * 500
ROWS = [
    (n, generate_text(n, 20 + n % 50), "xx", source) for n, source in enumerate(SOURCES)
] + EDGE_CASE_DOCUMENTS
WEIGHTS = {
    "a": 3.0,
    "b": 2.0,
    "c": 1.0,
    None: 1.0,
    "web": 1.0,
    "books": 1.0,
    "Ünï": 2.0,
}


def make_weights_df(spark, pairs):
    return make_df(spark, "source string, weight double", pairs)


def compute_water_filling_targets(sizes, weights, total, max_epochs):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: (total - sum(capped.values()))
            * uncapped[source]
            / sum(uncapped.values())
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_source_targets_match_water_filling(session):
    plan = plan_mix(
        documents(session, ROWS), make_weights_df(session, WEIGHTS.items())
    ).collect()
    expected = Counter(
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, _, source in ROWS
    )
    assert Counter((row.doc_id, row.source, row.size) for row in plan) == expected
    sizes = {
        source: sum(row.size for row in plan if row.source == source)
        for source in WEIGHTS
    }
    targets = compute_water_filling_targets(sizes, WEIGHTS, sum(sizes.values()), 3)
    assert targets["b"] == 3 * sizes["b"] and sizes["c"] < targets["c"] < 3 * sizes["c"]
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(180, *(row.size for row in source_rows)) / 2
        )
        assert all(
            abs(row.copies - target / sizes[source]) < 1 and row.copies <= 3
            for row in source_rows
        )


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(spark):
    docs = documents(spark, ROWS)
    weights = make_weights_df(spark, WEIGHTS.items())
    planned_counts = Counter(
        row.doc_id
        for row in plan_mix(docs, weights).collect()
        for _ in range(row.copies)
    )
    wide_df = with_extra_columns(
        docs.repartition(5), "size", "copies", "Draw", "origin", "target"
    )
    mixed_df = mix_sources(wide_df, weights)
    assert mixed_df.columns == wide_df.columns
    rows = mixed_df.collect()
    assert Counter(row.doc_id for row in rows) == planned_counts
    assert set(rows) <= set(wide_df.collect())


def test_seed_changes_sample_but_not_sample_size(spark):
    docs = documents(spark, [(n, "two words") for n in range(200)])
    weights = make_weights_df(spark, [("web", 1.0)])
    samples = [
        set(to_pandas_df(mix_sources(docs, weights, MixRule(0.25, seed=seed))).doc_id)
        for seed in (0, 1)
    ]
    assert len(samples[0]) == len(samples[1]) == 50 and samples[0] != samples[1]


def test_mix_is_below_requested_total_when_all_weighted_sources_are_capped(spark):
    docs = documents(
        spark, [(n, "one two", "xx", source) for n, source in enumerate("abcd")]
    )
    weights = make_weights_df(
        spark,
        [("a", 1.0), ("a", 1.0), ("b", None), ("c", float("nan")), ("unseen", 5.0)],
    )
    plan = plan_mix(docs, weights, MixRule(total=10, max_epochs=2))
    assert collect_sorted_rows(plan.select("doc_id", "copies")) == [
        (0, 2),
        (1, 0),
        (2, 0),
        (3, 0),
    ]


def test_cyclic_weights_use_code_point_order_with_nulls_last(spark):
    sorted_sources = ["B", "a", "￿", "\U0001f600", None]
    docs = documents(
        spark, [(1, "", "xx", source) for source in sorted_sources[::-1] * 2]
    )
    assert dict(cyclic_weights(docs, (1, 2, 3)).collect()) == dict(
        zip(sorted_sources, (1, 2, 3, 1, 2))
    )


def test_rule_rejects_invalid_max_epochs():
    with pytest.raises(ValueError):
        MixRule(max_epochs=0)
