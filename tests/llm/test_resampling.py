"""Tests for importance resampling: weights match reference n-gram models, and samples follow the weights."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise

import pytest

from tests.comparing import to_pandas_df
from tests.llm.building import EDGE_CASE_DOCUMENTS, documents, with_extra_columns
from tsquality.llm.resampling import (
    ResamplingRule,
    importance_resample,
    select_labelled_examples,
)


def extract_ngrams(text):
    tokens = re.findall(r"\w+|[^\w\s]+", (text or "").lower())
    return [*tokens, *pairwise(tokens)]


def test_log_weights_match_log_likelihood_ratio(spark):
    raw_texts = ["Good tidy words.", "words tidy good", "spam!! spam!!", "Ünï"]
    target_texts = ["good tidy prose."]
    num_buckets = 2**18
    raw_counts, target_counts = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (raw_texts, target_texts)
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        smoothed = target_counts[ngram] + num_buckets * raw_prob
        return math.log(
            smoothed / (target_counts.total() + num_buckets) / raw_prob
        ) + target_counts[ngram] / (2 * smoothed**2)

    corpora = (
        documents(spark, enumerate(corpus)) for corpus in (raw_texts, target_texts)
    )
    result = to_pandas_df(
        importance_resample(*corpora, ResamplingRule(0.5, num_buckets))
    ).sort_values("doc_id")
    assert list(result.log_weight) == pytest.approx(
        [sum(map(log_ratio, extract_ngrams(text))) for text in raw_texts]
    )


def test_documents_are_sampled_in_proportion_to_weights(spark):
    docs = documents(spark, [(n, "ab"[n % 2]) for n in range(100_000)])
    target_docs = documents(spark, [(n, "aaab"[n % 4]) for n in range(20_000)])
    result = to_pandas_df(
        importance_resample(docs, target_docs, ResamplingRule(0.05, buckets=64))
    )
    assert result.selected.sum() == 5000
    assert (result.doc_id[result.selected] % 2 == 0).mean() == pytest.approx(
        0.75, abs=0.02
    )


def test_selection_recovers_held_out_labels_on_sample_data(spark, data_root):
    docs, labels = (
        spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    )
    train_labels = labels.where("doc_id % 2 = 0")
    held_out_labels = labels.where("doc_id % 2 = 1")
    rule = ResamplingRule(train_labels.selectExpr("avg(quality)").first()[0])
    sample_df = importance_resample(
        docs, select_labelled_examples(docs, train_labels.where("quality = 1")), rule
    )
    selection_rates = (
        to_pandas_df(sample_df.join(held_out_labels, "doc_id"))
        .groupby("quality")
        .selected.mean()
    )
    assert selection_rates[1] > 0.9 and selection_rates[0] < 0.35


def test_edge_case_ranking_is_independent_of_partitioning(spark):
    docs = with_extra_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "rank", "weight", "noise"
    )
    result, repartitioned_result = (
        sorted(
            importance_resample(
                df, documents(spark, []), ResamplingRule(0.4)
            ).collect(),
            key=lambda row: row.rank,
        )
        for df in (docs, docs.repartition(5))
    )
    assert result == repartitioned_result
    assert [(row.rank, row.selected) for row in result] == [
        (n, n <= 5) for n in range(1, len(EDGE_CASE_DOCUMENTS) + 1)
    ]
    assert Counter(row[:2] for row in result) == Counter(
        (row[0], len(extract_ngrams(row[1]))) for row in EDGE_CASE_DOCUMENTS
    )
    assert [row.n_grams for row in result[-4:]] == [0] * 4
    assert all(row.log_weight == pytest.approx(0, abs=1e-6) for row in result)


def test_labelled_examples_respect_row_limit(spark):
    docs = documents(spark, [(n, "text") for n in range(20)])
    assert select_labelled_examples(docs, docs.union(docs), most=7).count() == 7
