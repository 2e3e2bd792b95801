"""Tests for the corpus pipeline, both per stage on synthetic documents and end to end."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_extra_columns,
    write_corpus,
)
from tsquality.llm.sharding import ShardRule
from tsquality.workspace import get_shared_folder, write_table

QUESTION = generate_text(700, 20)
CLEAN_DOCS = [
    (n, generate_text(n, 400), "xx", "web" if n % 4 else "news") for n in range(80)
]
LOW_QUALITY_DOCS = [
    (100, generate_text(100, 200).replace(" ", "### ")),
    (101, "buy it now " * 40),
]
DUPLICATE_DOCS = [(200, CLEAN_DOCS[1][1]), (201, CLEAN_DOCS[2][1] + " more")]
CONTAMINATED_DOCS = [(300, f"{generate_text(300, 200)}\n{QUESTION}")]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"), benchmark=[(1, QUESTION)]
    )
    docs = with_extra_columns(
        documents(
            spark,
            CLEAN_DOCS
            + LOW_QUALITY_DOCS
            + DUPLICATE_DOCS
            + CONTAMINATED_DOCS
            + EDGE_CASE_DOCUMENTS,
        ),
        "key",
        "size",
        "kept",
        "bucket",
    )
    rows_by_stage = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = write_table(stage(spark, docs, corpus_dir), name)
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


@pytest.mark.parametrize(
    ("before", "after", "dropped"),
    [
        ("input", "quality_rules", [100, 101, None, 902, 903, 904, 907, 908]),
        ("quality_rules", "near_dedup", [200, 201, 909, 909]),
        ("near_dedup", "decontamination", [300]),
    ],
)
def test_filter_drops_expected_rows_and_leaves_others_unchanged(
    outputs, before, after, dropped
):
    input_counts = Counter(outputs[before])
    output_counts = Counter(outputs[after])
    assert output_counts <= input_counts
    assert Counter(
        row.doc_id for row in (input_counts - output_counts).elements()
    ) == Counter(dropped)


def test_mix_upsamples_small_source_and_downsamples_large_source(outputs):
    before, after = (
        Counter(row.source for row in outputs[name])
        for name in ("decontamination", "mixing")
    )
    assert set(outputs["mixing"]) < set(outputs["decontamination"])
    assert (
        after["news"] > 2 * before["news"]
        and after[None] == 3
        and after["books"] < before["books"]
    )


def test_sharding_preserves_mixed_rows(outputs):
    assert Counter(row[:-3] for row in outputs["sharding"]) == Counter(
        map(tuple, outputs["mixing"])
    )


def test_pipeline_deduplicates_sample_corpus(spark, sample_dir):
    distinct_rows = (
        corpus_pipeline.run(spark, sample_dir)
        .select("doc_id", "text")
        .distinct()
        .collect()
    )
    assert len({row.text for row in distinct_rows}) == len(distinct_rows) > 50


def test_publish_shards_writes_to_output_dir_and_removes_intermediate_tables(
    spark, tmp_path
):
    corpus_dir = write_corpus(tmp_path, documents=CLEAN_DOCS)
    shared_dir = Path(get_shared_folder(spark))
    initial_paths = set(shared_dir.iterdir())
    totals = corpus_pipeline.publish_shards(
        spark, corpus_dir, str(tmp_path / "shards"), ShardRule(max_bytes=50_000)
    )
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    shards = {row.shard for row in rows}
    assert totals == {
        "shards": len(shards),
        "rows": len(rows),
        "bytes": sum(row.n_bytes for row in rows),
    }
    assert len(shards) > 3 and set(shared_dir.iterdir()) == initial_paths


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
