"""Predefined `query(spark, data_dir)` functions over a directory of corpus tables.

The directory contains `documents.parquet` (`doc_id`, `text`, `lang`, `source`), `benchmark.parquet`
(`item_id`, `text`) and `labels.parquet` (`doc_id`, `quality` as 0 or 1).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsquality.llm.decontamination import find_contamination
from tsquality.llm.language import identify_language, train_language_model
from tsquality.llm.mixing import cyclic_weights, plan_mix
from tsquality.llm.personal_data import replace_personal_data
from tsquality.llm.quality import evaluate_quality
from tsquality.llm.resampling import (
    ResamplingRule,
    importance_resample,
    select_labelled_examples,
)
from tsquality.llm.sharding import shard_manifest, write_shards
from tsquality.llm.simhash import group_near_duplicates
from tsquality.operators.joins import Lookup
from tsquality.workspace import generate_unique_path

# Mixing weights, assigned cyclically to sources in name order.
WEIGHT_CYCLE = (1, 2, 3)

# Environment variable holding the pseudonymization key, and a public fallback key for demos.
SURROGATE_KEY_VARIABLE = "TSQUALITY_SURROGATE_KEY"
_DEMO_SURROGATE_KEY = "not a secret"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, capped at three epochs per source."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mix_plan = plan_mix(docs, cyclic_weights(docs, WEIGHT_CYCLE))
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding one of five folds (`held_out`) from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    predictions = identify_language(docs, train_language_model(docs.where(fold != 0)))
    return predictions.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark passages and a digest of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the outlier test."""
    evaluated_docs = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated_docs.select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its group of exact and near duplicates."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and sample rank, using documents labelled good as the target.

    The sampling fraction is the fraction of positive labels, or 1 if there are no labels.
    """
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    (positive_fraction,) = labels.selectExpr(
        "coalesce(avg(int(quality = 1)), 1)"
    ).first()
    target = select_labelled_examples(docs, labels.where("quality = 1"))
    return importance_resample(docs, target, ResamplingRule(positive_fraction))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data and secrets in each document with surrogate values."""
    key = os.environ.get(SURROGATE_KEY_VARIABLE, _DEMO_SURROGATE_KEY).encode()
    return replace_personal_data(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), key
    )


def shard_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards in the shared directory and return each document's shard assignment."""
    sharded_docs = write_shards(
        read_corpus_table(spark, data_dir, "documents"),
        generate_unique_path(spark, "shards"),
    )
    with_manifest = Lookup.of(shard_manifest(sharded_docs), ["shard"]).join(
        sharded_docs
    )
    return with_manifest.select(
        "doc_id", "n_bytes", "shard", "shard_depth", "shard_rows", "shard_bytes"
    )
