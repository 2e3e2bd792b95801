"""Group exact and near duplicates by their SimHash fingerprints."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tsquality.llm.documents import (
    AliasedTable,
    document_key,
    filter_by_keys,
    apply_text_udf,
)
from tsquality.llm.hamming import find_hamming_links
from tsquality.operators.components import connected_components
from tsquality.operators.joins import Lookup
from tsquality.workspace import materialize

_HASH_SEED = 42


@dataclass(frozen=True)
class SimHashRule:
    """Fingerprints use shingles of `shingle_words` words and match within a Hamming distance of `max_distance`.

    `block_size` controls how finely dense parts of the index are partitioned. It does not affect the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    block_size: int = 8192

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.block_size < 1
            or not 0 <= self.max_distance < 64
        ):
            raise ValueError(
                "shingle_words and block_size must be positive, and max_distance from 0 to 63"
            )


def group_near_duplicates(
    docs: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits) and `component_id` for each row of `docs`.

    Text is ASCII-lowercased and tokenized on ASCII whitespace. Each space-joined shingle is hashed
    with XXH64, and a fingerprint bit is set if it is set in more than half of the hashes.
    Text shorter than a shingle is treated as one shingle. `component_id` is the smallest `doc_id`
    in the connected component of matching fingerprints.

    Null and empty texts have fingerprint 0, which is matched like any other. Rows with null or
    duplicate ids are grouped by their own texts; a group with only null ids has a null
    `component_id`. Other columns are ignored, and empty input produces empty output.
    """
    return _with_group_representatives(docs, rule).selectExpr(
        "key.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "leader.doc_id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Deduplicate `docs` to exactly one unmodified row per `group_near_duplicates` group.

    Keeps the row with the smallest `doc_id`, nulls last. Ties are broken by a hash of the
    row contents.
    """
    key_counts = (
        _with_group_representatives(docs, rule)
        .groupBy("key", F.expr("key = leader AS leads"))
        .count()
    )
    duplicate_keys = materialize(key_counts.where("NOT leads OR count > 1"))
    unique_docs = filter_by_keys(docs, duplicate_keys, "anti")
    duplicate_representatives = duplicate_keys.where("leads")
    if duplicate_representatives.isEmpty():
        return unique_docs
    return unique_docs.union(
        _deduplicate_by_key(filter_by_keys(docs, duplicate_representatives, "semi"))
    )


def _compute_simhash(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _with_group_representatives(docs: DataFrame, rule: SimHashRule) -> DataFrame:
    """Return each row's `key`, `fingerprint` and group representative (`leader`, the group's smallest key).

    Fingerprints are deduplicated before the Hamming search, so each is processed only once.
    """
    fingerprint_col = apply_text_udf(
        partial(_compute_simhash, shingle_words=rule.shingle_words), LongType()
    )
    fingerprints = materialize(
        docs.select(document_key().alias("key"), fingerprint_col.alias("fingerprint"))
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.expr("min(key) AS first"), F.expr("count(*) AS copies")
        )
    )
    components = connected_components(
        find_hamming_links(distinct_fingerprints, rule.max_distance, rule.block_size)
    )
    duplicate_groups = materialize(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .where("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    representatives = Lookup.of(
        duplicate_groups.groupBy("component").agg(F.expr("min(first) AS leader")),
        ["component"],
    )
    fingerprint_lookup = Lookup.of(
        representatives.join(duplicate_groups).select("fingerprint", "leader"),
        ["fingerprint"],
    )
    return fingerprint_lookup.join(fingerprints, "left").withColumn(
        "leader", F.coalesce("leader", "key")
    )


def _deduplicate_by_key(docs: DataFrame) -> DataFrame:
    """Keep one row per document key.

    Spark applies the window limit before the shuffle, so a hot key shuffles only one row per task.
    """
    aliased = AliasedTable.of(
        docs, key=document_key(), contents=F.xxhash64(F.to_json(F.struct("*")))
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("contents"))
    return aliased.restore(
        aliased.rows.withColumn("place", row_number).where("place = 1")
    )
