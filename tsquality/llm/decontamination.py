"""Detect and remove benchmark contamination in training documents using word n-gram overlap.

Texts are tokenized into words: runs of digits, lowercased ASCII letters and non-ASCII characters.
A window is an n-gram of `window_words` words from a benchmark item, or the entire item if it is
shorter. A document word is a hit if it falls within any occurrence of a window.

Null or empty text has no words, so such documents are clean and such items match nothing.
Items that share an `item_id` count as one, and a null `item_id` is treated as the empty string.
Each document is checked by its own text, even if ids are null or duplicated. An empty benchmark
leaves all documents clean, an empty corpus returns no rows, and other columns do not affect matching.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsquality.llm.documents import AliasedTable, document_key, filter_by_keys
from tsquality.operators.joins import Lookup
from tsquality.workspace import materialize

_WORD_CHARACTER = r"[\p{Alnum}\P{ASCII}]"
_SEPARATOR = r"[\p{ASCII}&&\P{Alnum}]"


@dataclass(frozen=True)
class OverlapRule:
    """Settings for n-gram overlap detection.

    `broadcast_windows` limits the number of hashes broadcast at once. A larger benchmark is split
    into blocks, each requiring one scan of the documents.
    """

    window_words: int = 10
    broadcast_windows: int = 4_000_000

    def __post_init__(self) -> None:
        if self.window_words < 1 or self.broadcast_windows < 1:
            raise ValueError("window_words and broadcast_windows must be positive")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Report the overlap of each row of `docs` with a `benchmark` of `item_id` and `text`.

    Returns `doc_id`, `n_words`, `n_hit`, the sorted matching `item_ids` (as strings), and the
    `spans` of matched words, each with a one-based `first` position and a `length`. See the module
    docstring for how nulls, duplicates and empty inputs are handled.
    """
    n_words = F.coalesce(
        F.regexp_count("text", F.lit(f"{_WORD_CHARACTER}+")), F.lit(0)
    ).cast("long")
    word_counts = docs.select(
        "doc_id", document_key().alias("key"), n_words.alias("n_words")
    )
    return word_counts.join(
        _BenchmarkIndex.of(benchmark, rule).hits(docs), "key", "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(aggregate(spans.length, 0L, (total, length) -> total + length), 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(spans, array()) AS spans",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows of `docs` in which `find_contamination` finds a hit, leaving the rest unchanged."""
    return filter_by_keys(docs, _BenchmarkIndex.of(benchmark, rule).hits(docs), "anti")


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return all rows of `docs`, with matched words and their trailing separators removed from `text`.

    The remaining text is preserved verbatim. Removing a span can join the surrounding words into a
    new match, so modified texts are rescanned until they are clean.
    """
    index = _BenchmarkIndex.of(benchmark, rule)
    aliased = AliasedTable.of(docs, "doc_id", "text")
    pending, clean_dfs = aliased.rows, []
    while not (hits := index.hits(pending)).isEmpty():
        keyed = pending.withColumn("key", document_key())
        clean_dfs.append(keyed.join(hits, "key", "anti").select(pending.columns))
        pending = materialize(
            _remove_spans(keyed.join(hits, "key")).select(pending.columns)
        )
    return aliased.restore(reduce(DataFrame.union, clean_dfs, pending))


@dataclass(frozen=True)
class _BenchmarkIndex:
    """An index of distinct benchmark windows (`hash`, `words`, `item_ids`), with their lengths and block count."""

    windows: Lookup
    lengths: list[int]
    blocks: int

    @classmethod
    def of(cls, benchmark: DataFrame, rule: OverlapRule) -> _BenchmarkIndex:
        items = benchmark.select(
            F.expr("coalesce(string(item_id), '') AS item_id"),
            _tokenize().alias("all_words"),
        )
        windows = Lookup.of(
            _explode_windows(
                items,
                F.expr(
                    f"array(greatest(1, least(size(all_words), {rule.window_words})))"
                ),
            )
            .groupBy("hash", "length", _window_text().alias("words"))
            .agg(F.expr("collect_set(item_id) AS item_ids")),
            ["length", "words"],
            windows="count(*)",
            lengths="collect_set(length)",
        )
        num_blocks = max(
            1, math.ceil(windows.metrics["windows"] / rule.broadcast_windows)
        )
        return cls(windows, sorted(windows.metrics["lengths"]), num_blocks)

    def hits(self, docs: DataFrame) -> DataFrame:
        """Return the materialized `key`, `item_ids` and `spans` of the contaminated documents."""
        candidates = reduce(
            DataFrame.union,
            (self._suspects(docs, block) for block in range(self.blocks)),
        )
        # Join on the window text to eliminate false positives from hash collisions.
        verified = self.windows.join(candidates)
        hit_positions_sql = "flatten(collect_set(sequence(first, first + length - 1)))"
        return materialize(
            verified.groupBy("key")
            .agg(
                F.expr(
                    "sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
                ),
                F.expr(f"sort_array(array_distinct({hit_positions_sql})) AS hit"),
            )
            .withColumn("following", F.expr("transform(hit, place -> place + 1)"))
            .selectExpr(
                "key",
                "item_ids",
                """zip_with(array_except(hit, following), array_except(following, hit),
                    (first, beyond) -> named_struct('first', first, 'length', beyond - first)) AS spans""",
            )
        )

    def _suspects(self, docs: DataFrame, block: int) -> DataFrame:
        """Return the document windows whose hash is in the given index block. Other windows are never shuffled."""
        hashes = self.windows.rows.where(
            F.pmod("hash", F.lit(self.blocks)) == block
        ).select("hash")
        tokenized = docs.select(
            document_key().alias("key"), _tokenize().alias("all_words")
        )
        candidates = _explode_windows(
            tokenized, F.lit(self.lengths).cast("array<int>")
        ).join(F.broadcast(hashes), "hash", "semi")
        return materialize(
            candidates.select("key", "first", "length", _window_text().alias("words"))
        )


def _tokenize() -> Column:
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(f"{_WORD_CHARACTER}+"), 0)


def _explode_windows(tokenized: DataFrame, lengths: Column) -> DataFrame:
    """Explode `all_words` into one row per n-gram of the given lengths, with `first`, `length` and `hash`."""
    return (
        tokenized.withColumn(
            "word_hashes", F.expr("transform(all_words, word -> xxhash64(word))")
        )
        .withColumn("length", F.explode(lengths))
        .withColumn("last", F.expr("size(word_hashes) - length + 1"))
        .withColumn(
            "first", F.expr("explode(CASE WHEN last > 0 THEN sequence(1, last) END)")
        )
        .withColumn("hash", F.expr("xxhash64(slice(word_hashes, first, length))"))
    )


def _window_text() -> Column:
    return F.expr("array_join(slice(all_words, first, length), ' ')")


def _remove_spans(docs: DataFrame) -> DataFrame:
    token_cols = {
        "lead": F.regexp_extract("text", f"^{_SEPARATOR}*", 0),
        "pieces": F.regexp_extract_all(
            "text", F.lit(f"{_WORD_CHARACTER}+{_SEPARATOR}*"), 0
        ),
    }
    clean_slices_sql = """zip_with(
        array_prepend(transform(spans, span -> span.first + span.length), 1),
        array_append(spans.first, size(pieces) + 1),
        (first, beyond) -> slice(pieces, first, beyond - first))"""
    return docs.withColumns(token_cols).withColumn(
        "text", F.expr(f"lead || array_join(flatten({clean_slices_sql}), '')")
    )
