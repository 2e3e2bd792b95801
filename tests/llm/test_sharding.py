"""Tests for sharding by extendible hashing, using recursive bucket splitting as the reference."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_extra_columns,
)
from tsquality.llm.sharding import (
    ShardRule,
    assign_shards,
    shard_manifest,
    write_shards,
)

RULE = ShardRule(max_bytes=4000)

# Some documents nearly fill a shard, so buckets must split far deeper than the average size suggests.
ROWS = [(n, generate_text(n, 550 if n % 8 == 0 else 5)) for n in range(300)]


def split(addresses, sizes, prefix="h"):
    if (
        len(addresses) < 2
        or sum(sizes[doc_id] for doc_id in addresses) <= RULE.max_bytes
    ):
        return dict.fromkeys(addresses, prefix)
    shards = {}
    for child_prefix in (prefix + "0", prefix + "1"):
        shards |= split(
            {
                doc_id: bits
                for doc_id, bits in addresses.items()
                if bits.startswith(child_prefix)
            },
            sizes,
            child_prefix,
        )
    return shards


def get_shard_assignments(session, rows, rule=RULE):
    return dict(
        collect_sorted_rows(
            assign_shards(documents(session, rows), rule).select("doc_id", "shard")
        )
    )


@pytest.fixture(scope="module")
def addresses(spark):
    """Return each document's unique hash prefix by forcing one document per shard."""
    return get_shard_assignments(spark, ROWS, ShardRule(max_bytes=1))


@pytest.mark.parametrize(("way", "count"), [("spark", 300), ("strained", 280)])
def test_only_oversized_buckets_are_split(request, addresses, way, count):
    sizes = {doc_id: len(text.encode()) + 8 for doc_id, text in ROWS[:count]}
    expected = split({doc_id: addresses[doc_id] for doc_id in sizes}, sizes)
    assert len(set(map(len, expected.values()))) > 3
    assert get_shard_assignments(request.getfixturevalue(way), ROWS[:count]) == expected


def test_write_shards_preserves_edge_case_rows_and_limits_shard_size(spark, tmp_path):
    rows = ROWS[:60] + EDGE_CASE_DOCUMENTS + [(7, generate_text(7, 100))] * 40
    docs = with_extra_columns(documents(spark, rows), "bucket", "address", "copy")
    written_df = write_shards(
        docs.withColumn("Shard", docs.doc_id), str(tmp_path / "shards"), RULE
    )
    assert written_df.columns == [*docs.columns, "n_bytes", "shard_depth", "shard"]
    assert Counter(row[:-3] for row in written_df.collect()) == Counter(
        map(tuple, docs.collect())
    )
    manifest = shard_manifest(written_df).collect()
    assert [row.shard_rows for row in manifest if row.shard_bytes > RULE.max_bytes] == [
        1
    ]
    assert sorted(row.shard_rows for row in manifest if "-" in row.shard) == [
        4,
        6,
        6,
        6,
        6,
        6,
        6,
    ]
    partition_dirs = sorted(
        file.parent.name for file in tmp_path.glob("shards/*/*.parquet")
    )
    assert partition_dirs == sorted(f"shard={row.shard}" for row in manifest)


def test_corpus_at_exact_size_limit_produces_one_shard(spark):
    assert get_shard_assignments(
        spark, [(1, "é"), (2, None)], ShardRule(max_bytes=18)
    ) == {1: "h", 2: "h"}
