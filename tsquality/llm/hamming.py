"""Link 64-bit fingerprints within a small Hamming distance using deletion-variant signatures.

If two fingerprints differ in at most k bits and are split into k // 2 + 1 segments, some segment
differs in at most one bit. Each segment is therefore indexed under every variant with one bit
replaced by a wildcard, the variants are equi-joined, and the candidates are verified.

Only distinct segment values are indexed, so the index size is bounded regardless of corpus size.
The fingerprints for each value are stored separately in bounded-size blocks and are joined in only
for candidate value pairs. This spreads a hot value across as many tasks as it has blocks. Each pair
of blocks emits only a spanning forest of its links rather than every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsquality.operators.joins import Lookup
from tsquality.workspace import materialize

_BITS = 64
_BLOCK = ["value", "low", "number"]
_PARTNER_BLOCK = ["partner", "low", "partner_number"]

# Number of fingerprints from one block to compare against the other block at a time.
_STRIPE_SIZE = 128

# Up to this many comparisons are faster to run natively in Spark than to send to Python.
_SMALL_PAIR_COUNT = 512


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return links (`one`, `other`) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must have a `fingerprint` column with no duplicates or nulls.
    """
    segments = _explode_segments(fingerprints, max_distance // 2 + 1)
    value_counts = materialize(
        segments.groupBy("value", "low", "high")
        .count()
        .withColumn("blocks", F.ceil(F.col("count") / block_size))
    )
    blocks = _assign_blocks(segments, value_counts)
    has_link_sql = f"exists(ones, one -> exists(others, other -> bit_count(one ^ other) BETWEEN 1 AND {max_distance}))"
    candidates = (
        _find_candidate_value_pairs(value_counts)
        .withColumn("number", F.expr("explode(sequence(0, blocks - 1))"))
        .join(blocks.toDF(*_BLOCK, "ones").hint("merge"), _BLOCK)
        .withColumn(
            "partner_number",
            F.expr(
                "explode(sequence(if(value = partner, number, 0), partner_blocks - 1))"
            ),
        )
        .join(blocks.toDF(*_PARTNER_BLOCK, "others").hint("merge"), _PARTNER_BLOCK)
        .where(
            f"bigint(size(ones)) * size(others) > {_SMALL_PAIR_COUNT} OR {has_link_sql}"
        )
        .select("ones", "others")
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [
                _find_spanning_links(
                    left_block.values.to_numpy(),
                    right_block.values.to_numpy(),
                    max_distance,
                )
                for left_block, right_block in zip(*batch.columns)
            ]
            if links:
                yield pa.record_batch(
                    list(np.concatenate(links, axis=1)), names=["one", "other"]
                )

    return candidates.mapInArrow(verify_candidates, "one long, other long")


def _explode_segments(fingerprints: DataFrame, num_segments: int) -> DataFrame:
    """Explode each `fingerprint` into one row per segment, with `value` masked to bits `low` through `high`."""
    bounds = pairwise(
        _BITS * segment // num_segments for segment in range(num_segments + 1)
    )
    ranges_sql = ", ".join(
        f"named_struct('low', {start}, 'high', {stop - 1})" for start, stop in bounds
    )
    return fingerprints.selectExpr(
        "fingerprint", f"inline(array({ranges_sql}))"
    ).withColumn(
        "value",
        F.expr(
            f"fingerprint & shiftleft(-1L, low) & shiftrightunsigned(-1L, {_BITS - 1} - high)"
        ),
    )


def _assign_blocks(segments: DataFrame, value_counts: DataFrame) -> DataFrame:
    """Hash-partition the fingerprints of each segment value across its `blocks`."""
    return (
        Lookup.of(
            value_counts.where("blocks > 1").select("value", "low", "blocks"),
            ["value", "low"],
        )
        .join(segments, "left")
        .withColumn(
            "number", F.expr("pmod(xxhash64(fingerprint), coalesce(blocks, 1))")
        )
        .groupBy(*_BLOCK)
        .agg(F.collect_list("fingerprint"))
    )


def _find_candidate_value_pairs(value_counts: DataFrame) -> DataFrame:
    """Pair each `value` with every `partner` that shares a wildcard variant.

    A value that occurs in multiple fingerprints is also paired with itself.
    """
    # A single hashed join key sorts much faster than two columns. A collision only adds a candidate.
    variants = value_counts.withColumn(
        "wildcard", F.expr("explode(sequence(low, high))")
    ).selectExpr(
        "*",
        "getbit(value, wildcard) = 1 AS is_set",
        "xxhash64(value & ~shiftleft(1L, wildcard), wildcard) AS signature",
    )
    partners = variants.where("is_set").selectExpr(
        "signature", "blocks AS partner_blocks"
    )
    one_bit_pairs = (
        variants.where("NOT is_set")
        .join(partners.hint("merge"), "signature")
        .selectExpr(
            "value",
            "low",
            "blocks",
            "value | shiftleft(1L, wildcard) AS partner",
            "partner_blocks",
        )
    )
    return one_bit_pairs.union(
        value_counts.where("count > 1").select(
            "value", "low", "blocks", "value", "blocks"
        )
    )


def _find_spanning_links(
    left_block: np.ndarray, right_block: np.ndarray, max_distance: int
) -> np.ndarray:
    """Build a spanning forest of the matches between two blocks using union-find.

    Returns an array of shape (2, n) with at most one link per node.
    """
    nodes = np.concatenate([left_block, right_block])
    root = np.arange(len(nodes))
    for start in range(0, len(left_block), _STRIPE_SIZE):
        differing_bits = (
            left_block[start : start + _STRIPE_SIZE, None] ^ right_block
        ).view(np.uint64)
        rows, columns = np.nonzero(np.bitwise_count(differing_bits) <= max_distance)
        src, dst = rows + start, columns + len(left_block)
        while (unmerged := root[src] != root[dst]).any():
            src = root[src[unmerged]]
            dst = root[dst[unmerged]]
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while (root[root] != root).any():
                root = root[root]
    links = np.stack([nodes, nodes[root]])
    return links[:, links[0] != links[1]]
