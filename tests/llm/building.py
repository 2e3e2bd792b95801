"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_arrow_table, make_df

CORPUS_TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
    },
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int"},
}

LATIN_SYLLABLES = tuple(
    consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"
)


def generate_text(
    seed: int, n_words: int, syllables: Sequence[str] = LATIN_SYLLABLES
) -> str:
    """Generate random pseudo-words, twelve per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


LONG_TEXT = generate_text(-1, 30_000)

# Covers nulls in every column, texts without words, a very long text, special characters, and duplicate rows and ids.
EDGE_CASE_DOCUMENTS = [
    (None, generate_text(901, 70), "xx", "web"),
    (None, None, None, None),
    (902, None, "xx", "web"),
    (903, "", "xx", "web"),
    (904, " \t\r\n\x0b\x0c", "xx", None),
    (905, generate_text(905, 80), None, None),
    (906, LONG_TEXT, "xx", "books"),
    (907, "ÀB Cd İ x\x1cy\x85z \U0001f600 \x00 K", "xx", "Ünï"),
    (908, "12 34", "xx", "web"),
    *[(909, generate_text(909, 60), "xx", "web")] * 3,
    (909, generate_text(910, 60), "xx", "books"),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (id, text, language, source) tuples. The last two fields are optional."""
    return make_df(
        spark,
        CORPUS_TABLES["documents"],
        [(*row, *("xx", "web")[len(row) - 2 :]) for row in rows],
    )


def benchmark(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, CORPUS_TABLES["benchmark"], rows)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns whose values equal their names, including one whose name needs quoting."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in (*names, "_aside_0", "odd.`name"))
    )


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables as Parquet. Tables that are not provided are written empty."""
    for name, columns in CORPUS_TABLES.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
