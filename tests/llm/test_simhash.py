"""Tests for SimHash fingerprints, links and groups against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.building import make_df
from tests.llm.building import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_extra_columns,
)
from tsquality.llm.hamming import find_hamming_links
from tsquality.llm.simhash import (
    SimHashRule,
    drop_near_duplicates,
    group_near_duplicates,
)

ORIGINAL_TEXT = generate_text(1, 600)
ROWS = [
    *((n, generate_text(n, 50)) for n in range(10, 20)),
    *((n, f"{ORIGINAL_TEXT} {generate_text(n, n - 20)}") for n in range(20, 45)),
    *((n, generate_text(2, 40)) for n in range(50, 75)),
    (3, generate_text(2, 40).upper().replace(" ", "\t ")),
    (None, generate_text(10, 50)),
    (4, f"changed {LONG_TEXT}"),
    (5, "one two three"),
    (6, "la la la la la la da"),
    *EDGE_CASE_DOCUMENTS,
]


def compute_expected_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_expected_components(nodes, links):
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in links:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def expected():
    fingerprints = [compute_expected_fingerprint(row[1]) for row in ROWS]
    components = compute_expected_components(
        fingerprints, find_pairs_within_distance(set(fingerprints), 4)
    )
    id_fingerprint_pairs = [
        (row[0], value) for row, value in zip(ROWS, fingerprints) if row[0] is not None
    ]
    return [
        (
            row[0],
            f"{fingerprint:016x}",
            min(
                (
                    doc_id
                    for doc_id, value in id_fingerprint_pairs
                    if value in components[fingerprint]
                ),
                default=None,
            ),
        )
        for row, fingerprint in zip(ROWS, fingerprints)
    ]


@pytest.mark.parametrize(
    ("distance", "block_size"),
    [(4, 8192), (4, 5), (4, 1), (3, 16), (7, 16), (1, 16), (0, 16)],
)
def test_hamming_link_components_match_all_pairs_search(spark, distance, block_size):
    rng = random.Random(distance)

    def flip_bits(value, num_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    centres = [rng.getrandbits(64) for _ in range(200)]
    unsigned = centres + [
        flip_bits(centre, distance + n % 2) for n, centre in enumerate(centres)
    ]
    unsigned += [
        flip_bits(centres[0], rng.randint(1, 9), range(40)) for _ in range(200)
    ]
    fingerprints = {value - 2**63 for value in unsigned}
    links = find_hamming_links(
        make_df(spark, "fingerprint bigint", zip(fingerprints)), distance, block_size
    ).collect()
    assert compute_expected_components(
        fingerprints, links
    ) == compute_expected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_fingerprints_and_groups_match_reference(session, expected):
    docs = with_extra_columns(
        documents(session, ROWS), "fingerprint", "key", "component_id"
    )
    assert Counter(map(tuple, group_near_duplicates(docs).collect())) == Counter(
        expected
    )
    assert (
        len({fingerprint for _, fingerprint, component in expected if component == 20})
        > 3
    )


def test_deduplication_keeps_one_row_per_group(spark, expected):
    docs = with_extra_columns(documents(spark, ROWS), "key", "place", "count")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    # Two different texts share doc_id 909 and form separate groups.
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [*{row[2] for row in expected}, 909]
    )


def test_rule_rejects_invalid_max_distance():
    with pytest.raises(ValueError):
        SimHashRule(max_distance=64)
