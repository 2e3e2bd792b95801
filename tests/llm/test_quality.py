"""Tests for quality rules: the robust estimate against an exhaustive search, and filtering of synthetic documents."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.building import make_df
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_extra_columns,
)
from tsquality.llm.quality import (
    COUNT_COLUMNS,
    QualityRule,
    drop_low_quality,
    evaluate_quality,
)
from tsquality.llm.robust import chi_square_quantile, fit_mcd


def table(seed):
    return generate_text(seed, 80).replace(" ", " | ")


# Tabular text is typical in "sheets" but an outlier in "web", where a large share of the rows duplicate one junk text.
CLEAN_DOCS = [(n, generate_text(n, 60 + n), "xx", "web") for n in range(60)]
CLEAN_DOCS += [(100 + n, table(n), "xx", "sheets") for n in range(35)]
CLEAN_DOCS += [
    (150, generate_text(150, 90), "xx", "tiny"),
    (151, generate_text(151, 90), "rare", "tiny"),
]
OUTLIER_DOCS = [
    (200, table(200), "xx", "web"),
    (201, generate_text(201, 80).upper(), "xx", "web"),
    (202, generate_text(202, 80), "xx", "sheets"),
    (203, generate_text(203, 80).replace(" ", "$$$ "), "xx", "tiny"),
    (909, generate_text(204, 80).upper(), "xx", "web"),
    *(
        (300 + n, generate_text(205, 80).replace(" ", "### "), "xx", "web")
        for n in range(60)
    ),
]
BASE_RULE_FAILURES = [
    (400, generate_text(400, 49), "xx", "web"),
    (401, "buy it now " * 30, "xx", "web"),
]


def test_mcd_estimate_uses_minimum_determinant_subset(session):
    rng = np.random.default_rng(3)
    points_by_group = {}
    for group in ("one", "other"):
        inliers = rng.normal(size=(12, 2)) @ rng.normal(size=(2, 2)) * 20
        points_by_group[group] = np.vstack(
            [inliers, rng.normal(size=(4, 2)) * 5 + 400]
        ).round()
    rows = [
        (group, *point)
        for group, points in points_by_group.items()
        for point in points.tolist()
    ]
    models = fit_mcd(
        make_df(session, "group string, x double, y double", rows),
        ["x", "y"],
        support=0.75,
    ).collect()
    assert len(models) == 2
    # Truncating a bivariate normal distribution to its central 75% scales the covariance by this factor.
    shrinkage = 1 - np.log(4) / 3
    for model in models:
        subsets = map(np.array, combinations(points_by_group[model.group], 12))
        best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
        covariance = np.cov(best_subset.T, bias=True) / shrinkage + np.eye(2)
        assert [model.mean_0, model.mean_1] == pytest.approx(best_subset.mean(axis=0))
        precision = [model.precision_0_0, model.precision_0_1, model.precision_1_1]
        assert precision == pytest.approx(np.linalg.inv(covariance)[np.triu_indices(2)])
        assert model.log_determinant == pytest.approx(np.log(np.linalg.det(covariance)))


@pytest.mark.parametrize(
    ("share", "degrees", "tabled"),
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.999, 6, 22.458)],
)
def test_chi_square_quantiles_match_reference_values(share, degrees, tabled):
    assert chi_square_quantile(share, degrees) == pytest.approx(tabled, abs=1e-3)


def test_quality_baseline_is_per_source_and_ignores_duplicates(spark):
    docs = with_extra_columns(
        documents(
            spark, CLEAN_DOCS + OUTLIER_DOCS + BASE_RULE_FAILURES + EDGE_CASE_DOCUMENTS
        ),
        "kept",
        "key",
        "n_words",
        "group",
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    valid_edge_cases = [
        row for row in EDGE_CASE_DOCUMENTS if len((row[1] or "").split()) >= 50
    ]
    assert Counter(row[:4] for row in filtered_df.collect()) == Counter(
        CLEAN_DOCS + valid_edge_cases
    )


def test_counts_and_base_rule_boundaries(spark):
    rows = [
        (1, "A b c\n \nA b c\n \n<é> #1\r\nd e f g"),
        (2, "x x x x y z w"),
        (3, None),
    ]
    quality_df = evaluate_quality(documents(spark, rows), QualityRule(least_words=7))
    assert sorted(
        map(
            tuple,
            quality_df.select(
                "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
            ).collect(),
        )
    ) == [
        (1, 12, 15, 3, 1, 6, 4, 11, 2, False, True),
        (2, 7, 7, 0, 0, 4, 1, 7, 0, True, False),
        (3, 0, 0, 0, 0, 0, 0, 0, 0, True, False),
    ]
