"""Partition documents into size-bounded shards using extendible hashing.

A document's address is a hash with a leading 1 bit. A bucket is an address prefix that includes
this bit: bucket 1 is the whole corpus, and bucket b splits into 2b and 2b + 1.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsquality.llm.documents import AliasedTable, seeded_hash
from tsquality.operators.joins import Lookup
from tsquality.operators.numbering import numbered
from tsquality.workspace import checkpoint_with, materialize_with

_ADDRESS_BITS = 62
_ID_BYTES = 8

# Extra hash bits examined per pass beyond what uniform bucket sizes would need, so one pass is usually enough.
_SPARE_BITS = 3


@dataclass(frozen=True)
class ShardRule:
    """Limits each shard to `max_bytes`. A document's size is its UTF-8 text length plus 8 bytes for its id."""

    max_bytes: int = 64 * 2**20
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_bytes <= 0:
            raise ValueError("max_bytes must be positive")


def assign_shards(docs: DataFrame, rule: ShardRule = ShardRule()) -> DataFrame:
    """Assign each row to a shard.

    Starting from a single bucket, only buckets over the size limit are split on the next hash bit.
    When documents are added, shards that stay within the limit therefore keep their names and rows.

    Returns `docs` with `n_bytes`, `shard_depth` (the prefix length in bits) and `shard` ("h" followed
    by the prefix bits). Existing columns with these names are overwritten; others are unchanged.

    Null ids and texts are hashed like any other value, and null text counts as zero bytes. Rows with
    the same id and text have the same hash and cannot be split: if together they exceed the limit,
    they go to numbered overflow shards such as "h01-2". A shard exceeds the limit only when it
    consists of a single oversized document. Empty input produces empty output.
    """
    aliased = AliasedTable.of(docs, "doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ID_BYTES
    hashed_docs = aliased.rows.withColumns(
        {"address": _hash_address(rule), "n_bytes": n_bytes}
    )
    directory, slot_bits = _build_bucket_directory(
        hashed_docs.select("address", "n_bytes"), rule.max_bytes
    )
    matching_bucket_sql = f"filter(buckets, listed -> listed.bucket = shiftright(address, {_ADDRESS_BITS} - listed.shard_depth))"
    sharded_docs = (
        directory.join(hashed_docs.withColumn("slot", _address_prefix(slot_bits)))
        .selectExpr("* EXCEPT (buckets)", f"inline({matching_bucket_sql})")
        .withColumn("shard", F.expr("'h' || substr(bin(bucket), 2)"))
    )
    if directory.metrics["overflows"]:
        overflow_shard = F.expr(
            f"shard || '-' || string(copy div greatest(1, {rule.max_bytes} div n_bytes))"
        )
        overflow_docs = (
            numbered(sharded_docs.where("overflows"), "copy", ["bucket"])
            .withColumn("shard", overflow_shard)
            .drop("copy")
        )
        sharded_docs = sharded_docs.where("NOT overflows").unionByName(overflow_docs)
    return aliased.restore(sharded_docs, "n_bytes", "shard_depth", "shard")


def write_shards(
    docs: DataFrame, output_dir: str, rule: ShardRule = ShardRule()
) -> DataFrame:
    """Write each shard from `assign_shards` as one Parquet file under `output_dir`/shard=NAME, and read them back.

    `output_dir` must not already exist. Documents are sorted by hash within each file.
    """
    sharded_docs = assign_shards(docs, rule)
    # Partition by shard number. Hash partitioning by name would give some tasks several shards and others none.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_sql = "bigint(conv(translate(split_part(shard, '-', 1), 'h', '1'), 2, 10))"
    partition_id = F.expr(
        f"int(({bucket_sql} + bigint('0' || split_part(shard, '-', 2))) % {num_partitions})"
    )
    sorted_docs = sharded_docs.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("shard", _hash_address(rule))
    sorted_docs.write.partitionBy("shard").parquet(output_dir)
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(output_dir)


def shard_manifest(sharded_docs: DataFrame) -> DataFrame:
    """Return the row count (`shard_rows`) and total size (`shard_bytes`) of each `shard`."""
    return sharded_docs.groupBy("shard").agg(
        F.expr("count(*) AS shard_rows"), F.expr("sum(n_bytes) AS shard_bytes")
    )


def _hash_address(rule: ShardRule) -> Column:
    """Return the document's address, rehashed so that shards are uncorrelated with samples using the same seed."""
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(seeded_hash(rule.seed)), 64 - _ADDRESS_BITS
    )
    return hash_bits.bitwiseOR(1 << _ADDRESS_BITS)


def _address_prefix(depth: int) -> Column:
    return F.shiftright("address", _ADDRESS_BITS - depth)


def _build_bucket_directory(entries: DataFrame, max_bytes: int) -> tuple[Lookup, int]:
    """Return a lookup from each `slot` to its `buckets`, and the slot prefix length in bits.

    The prefix length is the minimum bucket depth, so a very deep bucket adds only its own entries
    instead of doubling the directory.
    """
    buckets, metrics = checkpoint_with(
        _find_leaf_buckets(entries, max_bytes).withColumn(
            "shard_depth", F.expr("length(bin(bucket)) - 1")
        ),
        bits="coalesce(min(shard_depth), 0)",
    )
    slots = buckets.groupBy(
        F.expr(f"shiftright(bucket, shard_depth - {metrics['bits']}) AS slot")
    ).agg(F.expr("collect_list(struct(bucket, shard_depth, overflows)) AS buckets"))
    return (
        Lookup.of(slots, ["slot"], overflows="bool_or(array_max(buckets.overflows))"),
        metrics["bits"],
    )


def _find_leaf_buckets(entries: DataFrame, max_bytes: int) -> DataFrame:
    """Return the leaf buckets, with `overflows` set where duplicate rows exceed the size limit.

    One pre-aggregated pass over the entries resolves several levels of splits. Further passes
    aggregate only the entries of buckets that are still too large.
    """
    entries, metrics = materialize_with(entries, largest="coalesce(sum(n_bytes), 1)")
    pending, depth, leaf_dfs = entries, 0, []
    while True:
        required_bits = max(0, math.ceil(math.log2(metrics["largest"] / max_bytes)))
        max_depth = min(_ADDRESS_BITS, depth + required_bits + _SPARE_BITS)
        frontier, metrics = checkpoint_with(
            _split_buckets(pending, depth, max_depth, max_bytes),
            largest="max(if(splits, n_bytes, NULL))",
        )
        leaf_dfs.append(frontier.where("NOT splits").select("bucket", "overflows"))
        if metrics["largest"] is None:
            return reduce(DataFrame.union, leaf_dfs)
        oversized = Lookup.of(frontier.where("splits").select("bucket"), ["bucket"])
        pending = oversized.join(
            entries.withColumn("bucket", _address_prefix(max_depth)), "semi"
        )
        depth = max_depth


def _split_buckets(
    entries: DataFrame, depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Split buckets from `depth` to `max_depth` and return the leaves. Those marked `splits` need another pass."""
    agg_exprs = [
        F.expr(sql)
        for sql in (
            "sum(n_bytes) AS n_bytes",
            "sum(rows) AS rows",
            "min(low) AS low",
            "max(high) AS high",
        )
    ]
    prefix_stats = (
        entries.withColumn("cell", _address_prefix(max_depth))
        .selectExpr(
            "cell", "n_bytes", "1L AS rows", "address AS low", "address AS high"
        )
        .groupBy("cell")
        .agg(*agg_exprs)
    )
    enclosing_buckets = F.array(
        *(F.shiftright("cell", bits) for bits in range(max_depth - depth + 1))
    )
    sibling_window = "OVER (PARTITION BY shiftright(bucket, 1))"
    return (
        prefix_stats.withColumn("bucket", F.explode(enclosing_buckets))
        .groupBy("bucket")
        .agg(*agg_exprs)
        .selectExpr(
            "bucket",
            "n_bytes",
            f"n_bytes > {max_bytes} AND rows > 1 AS overflows",
            f"n_bytes > {max_bytes} AND low < high AS splits",
            f"sum(n_bytes) {sibling_window} > {max_bytes} AND min(low) {sibling_window} < max(high) {sibling_window} AS parent_splits",
        )
        .where(
            f"(bucket = 1 OR parent_splits) AND (NOT splits OR bucket >= {1 << max_depth})"
        )
    )
