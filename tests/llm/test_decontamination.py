"""Test benchmark decontamination against a brute-force n-gram search."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.building import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    benchmark,
    documents,
    generate_text,
    with_extra_columns,
)
from tsquality.llm.decontamination import (
    OverlapRule,
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)

QUESTION = generate_text(50, 14)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, QUESTION.upper() + " and more"),
    (3, "Short_Item 7"),
    (None, "Àb cd"),
    (4, None),
    (5, "?!"),
    (6, "ha " * 10),
]
ROWS = [
    (1, f"{generate_text(1, 30)} {QUESTION} {generate_text(2, 30)}"),
    (2, QUESTION.title().replace(" ", " -- ")),
    (3, " ".join(QUESTION.split()[:9])),
    (4, f"{LONG_TEXT} {QUESTION}"),
    (5, "short item 7, then SHORT\nITEM 7 and short item 70"),
    (6, "ha " * 25),
    (7, "àb cd"),
    (None, QUESTION),
    *[(909, QUESTION)] * 2,
    *EDGE_CASE_DOCUMENTS,
]


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def compute_expected_overlap(text):
    """Return the word count, the 1-based positions of matched words, and the ids of matched benchmark items."""
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        length = min(10, len(item_words))
        ngrams = [
            item_words[start : start + length]
            for start in range(len(item_words) - length + 1)
        ]
        for start in range(len(words) if item_words else 0):
            if words[start : start + length] in ngrams:
                hit_positions.update(range(start + 1, start + length + 1))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(words), frozenset(hit_positions), tuple(sorted(matched_ids))


@pytest.mark.parametrize(
    ("way", "rule"),
    [("spark", OverlapRule()), ("strained", OverlapRule(broadcast_windows=4))],
)
def test_find_contamination_matches_brute_force(request, way, rule):
    session = request.getfixturevalue(way)
    docs = with_extra_columns(documents(session, ROWS), "key", "hash", "words", "first")
    result = find_contamination(
        docs, with_extra_columns(benchmark(session, BENCHMARK_ITEMS), "length"), rule
    ).collect()

    def get_hit_positions(row):
        return frozenset(
            position
            for start, length in row.spans
            for position in range(start, start + length)
        )

    assert all(row.n_hit == len(get_hit_positions(row)) for row in result)
    actual = Counter(
        (row.doc_id, row.n_words, get_hit_positions(row), tuple(row.item_ids))
        for row in result
    )
    assert actual == Counter(
        (row[0], *compute_expected_overlap(row[1])) for row in ROWS
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs = with_extra_columns(documents(spark, ROWS), "key")
    clean_df = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs.columns
    assert Counter(clean_df.collect()) == Counter(
        row for row in docs.collect() if not compute_expected_overlap(row.text)[1]
    )


def test_span_removal_preserves_other_text_and_repeats_until_clean(spark):
    rows = [
        (1, "» Keep: Red, GREEN blue! Keep too."),
        (2, "red red green blue green blue end"),
        (3, "red"),
        (4, None),
    ]
    docs = with_extra_columns(documents(spark, rows), "spans", "pieces")
    clean_df = cut_contaminated_spans(docs, benchmark(spark, [(1, "red green blue")]))
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df.select("doc_id", "text")) == [
        (1, "» Keep: Keep too."),
        (2, "end"),
        (3, "red"),
        (4, None),
    ]


def test_empty_benchmark_keeps_all_rows(spark):
    assert drop_contaminated(
        documents(spark, ROWS), benchmark(spark, [])
    ).count() == len(ROWS)
