"""Shared helpers for document keys, text UDFs and passthrough columns."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tsquality.workspace import checkpoint

_BITMAP_WORDS = 2**20


def document_key() -> Column:
    """Build a join key that distinguishes documents even when `doc_id` is null or duplicated.

    The key is never null and sorts by `doc_id`, nulls last. Rows share a key only if both id and
    text match, so duplicate texts with different ids do not create a hot key.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def filter_by_keys(
    docs: DataFrame, keys: DataFrame, how: Literal["semi", "anti"]
) -> DataFrame:
    """Semi or anti join `docs` with a materialized table whose `key` column holds `document_key` values.

    The key set grows with the corpus, so only a bounded-size bitmap of key hashes is broadcast as a
    prefilter. Documents whose bit is not set cannot match and skip the shuffle. The rest are shuffled
    and joined on the exact key, and Spark splits any partitions skewed by duplicate rows.
    """
    aliased = AliasedTable.of(docs, key=document_key())
    word_index = F.pmod(F.xxhash64("key"), F.lit(_BITMAP_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(xxhash64(key) >>> 58))")
    bitmap = checkpoint(
        keys.groupBy(word_index.alias("word")).agg(F.bit_or(bit_mask).alias("bits"))
    )
    with_bitmap = aliased.rows.withColumn("word", word_index).join(
        F.broadcast(bitmap), "word", "left"
    )
    is_set = F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    joined = with_bitmap.where(is_set).join(
        keys.select("key").hint("merge"), "key", how
    )
    return aliased.restore(
        joined if how == "semi" else joined.unionByName(with_bitmap.where(~is_set))
    )


def seeded_hash(seed: int) -> Column:
    """Return a seeded 64-bit hash per document that is deterministic across runs and partitionings."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(hash_col, 12) + 0.5) / 2.0**52


def apply_text_udf(func: Callable[[bytes], Any], return_type: DataType) -> Column:
    """Apply `func` to each text's UTF-8 bytes in an Arrow UDF. Null text is passed as empty bytes."""
    arrow_type = to_arrow_type(return_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py() or b"") for text in texts], arrow_type)

    return F.arrow_udf(apply, return_type)(F.col("text").cast("binary"))


@dataclass(frozen=True)
class AliasedTable:
    """A table whose passthrough columns are temporarily aliased to avoid name collisions with working columns."""

    rows: DataFrame
    original_names: dict[str, str]

    @classmethod
    def of(
        cls, docs: DataFrame, *input_cols: str, **derived_cols: Column
    ) -> AliasedTable:
        """Alias all columns except `input_cols`, and add `derived_cols`, resolved against the original names."""
        original_names = {
            name if name in input_cols else f"_aside_{i}": name
            for i, name in enumerate(docs.columns)
        }
        return cls(
            docs.select("*", *derived_cols.values()).toDF(
                *original_names, *derived_cols
            ),
            original_names,
        )

    def restore(self, df: DataFrame, *output_cols: str) -> DataFrame:
        """Restore the original columns and append `output_cols`, which replace original columns of the same name."""
        original_cols = [
            F.col(alias).alias(name)
            for alias, name in self.original_names.items()
            if name.lower() not in output_cols
        ]
        return df.select(*original_cols, *output_cols)
