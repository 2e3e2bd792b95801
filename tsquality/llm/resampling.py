"""Select documents that resemble a target corpus using importance resampling.

Follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
Two generative models over hashed unigrams and bigrams are fitted, one on the target corpus and one
on the raw corpus. A document's importance weight is its likelihood ratio under the two models.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tsquality.llm.documents import AliasedTable, apply_text_udf, seeded_hash, uniform
from tsquality.operators.numbering import numbered
from tsquality.workspace import materialize_with

_TOKEN = re.compile(r"\w+|[^\w\s]+")

# An odd multiplier that makes the bigram hash depend on token order.
_PAIR_MULTIPLIER = 0x9E3779B97F4A7C15

_WEIGHT_SCHEMA = StructType(
    [StructField("n_grams", LongType()), StructField("log_weight", DoubleType())]
)


@dataclass(frozen=True)
class ResamplingRule:
    """Sampling fraction (`share`) and hash `buckets` per model. Model size is independent of corpus size."""

    share: float
    buckets: int = 2**16
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.share <= 1 or self.buckets < 1:
            raise ValueError("share must be from 0 to 1, and buckets must be positive")


def importance_resample(
    docs: DataFrame, target: DataFrame, rule: ResamplingRule
) -> DataFrame:
    """Sample `docs` without replacement, weighted by the likelihood ratio of the `target` and raw models.

    Returns one row per row of `docs`: `doc_id`, `n_grams`, `log_weight`, `rank` and `selected`.
    The 1-based rank orders rows by log weight plus seeded Gumbel noise, so the top k rows form a
    weighted sample for any k. The number of selected rows is `share` of the total, rounded.

    All n-grams are counted. Null and empty texts have no n-grams, get a log weight of 0, and rank
    last. Duplicate rows are counted separately and get consecutive ranks; other ties are broken by
    smallest id, and null ids are allowed. An empty target gives a uniform sample. Other columns
    are ignored, and empty input produces empty output.
    """
    num_buckets = rule.buckets
    log_ratios = _compute_log_ratios(
        _count_ngrams_per_bucket(target, num_buckets),
        _count_ngrams_per_bucket(docs, num_buckets),
    )

    def compute_log_weight(data: bytes) -> tuple[int, float]:
        ngram_buckets = _hash_ngrams(data, num_buckets)
        return len(ngram_buckets), log_ratios[ngram_buckets].sum()

    noise = -F.log(-F.log(uniform(F.xxhash64(F.lit("gumbel"), seeded_hash(rule.seed)))))
    weighted_docs, metrics = materialize_with(
        docs.select(
            "doc_id",
            apply_text_udf(compute_log_weight, _WEIGHT_SCHEMA).alias("weight"),
            noise.alias("noise"),
        ).selectExpr(
            "doc_id", "weight.*", "noise", "monotonically_increasing_id() AS row"
        ),
        rows="count(*)",
    )
    # The final sort key lets range partitioning split a large group of duplicate rows.
    sorted_docs = weighted_docs.orderBy(
        F.expr("n_grams = 0"), F.expr("-(log_weight + noise)"), "doc_id", "row"
    )
    return numbered(
        sorted_docs.select("doc_id", *_WEIGHT_SCHEMA.names), "place"
    ).selectExpr(
        "doc_id",
        *_WEIGHT_SCHEMA.names,
        "place + 1 AS rank",
        f"place < {round(rule.share * metrics['rows'])} AS selected",
    )


def select_labelled_examples(
    docs: DataFrame, ids: DataFrame, most: int = 200_000
) -> DataFrame:
    """Build a target corpus of documents whose `doc_id` is in `ids`, deterministically sampling up to `most` ids.

    The limit keeps the ids small enough to broadcast, which avoids shuffling text. Null ids never match.
    """
    aliased = AliasedTable.of(docs, "doc_id")
    sampled_ids = (
        ids.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    return aliased.restore(
        aliased.rows.join(F.broadcast(sampled_ids), "doc_id", "semi")
    )


def _hash_ngrams(data: bytes, num_buckets: int) -> np.ndarray:
    tokens = _TOKEN.findall(data.decode(errors="replace").lower())
    unigram_hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens)
    )
    bigram_hashes = (
        unigram_hashes[:-1] * np.uint64(_PAIR_MULTIPLIER) + unigram_hashes[1:]
    )
    return (np.concatenate([unigram_hashes, bigram_hashes]) >> 32).astype(
        np.int64
    ) % num_buckets


def _count_ngrams_per_bucket(docs: DataFrame, num_buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket. Each task pre-aggregates its partition and shuffles one row per bucket."""

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counts, _hash_ngrams(text.as_py() or b"", num_buckets), 1)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonempty_buckets, counts[nonempty_buckets]], names=["bucket", "grams"]
        )

    partial_counts = docs.selectExpr("binary(text) AS text").mapInArrow(
        count_partition_ngrams, "bucket long, grams long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.expr("sum(grams) AS grams")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["grams"].to_numpy(), num_buckets
    )


def _compute_log_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray
) -> np.ndarray:
    """Compute the smoothed target-to-raw log probability ratio for each bucket.

    The raw model uses add-one smoothing. The target model uses the same total pseudocount,
    distributed according to the raw model.

    The log of a small count is biased downward by half its variance. Correct for this so that a
    small target corpus does not penalize long documents.
    """
    prior_count = len(raw_counts)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + prior_count)
    smoothed_counts = target_counts + prior_count * raw_probs
    return np.log(
        smoothed_counts / smoothed_counts.sum() / raw_probs
    ) + target_counts / (2 * smoothed_counts**2)
