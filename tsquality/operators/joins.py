"""Size- and skew-aware joins against lookup tables with one row per join key."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tsquality.functions.names import quoted
from tsquality.operators.skew import find_hot_groups
from tsquality.workspace import checkpoint_with


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table of known size, e.g. with one row per series or per series and day."""

    rows: DataFrame
    keys: list[str]
    size_bytes: int
    metrics: dict[str, Any]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], **metrics: Column | str
    ) -> Lookup:
        """Eagerly checkpoint `rows`, computing its size and the `metrics` aggregates in the same pass."""
        size_exprs = [
            _byte_size_sql(quoted(field.name), field.dataType) for field in rows.schema
        ]
        rows, metric_values = checkpoint_with(
            rows, _bytes=f"sum({' + '.join(size_exprs)})", **metrics
        )
        return cls(rows, list(keys), metric_values.pop("_bytes") or 0, metric_values)

    @property
    def is_empty(self) -> bool:
        return self.size_bytes == 0

    @property
    def is_small(self) -> bool:
        """Whether the table is within the session's broadcast threshold."""
        return self.size_bytes <= _broadcast_threshold(self.rows.sparkSession)

    def join(
        self, rows: DataFrame, how: str = "inner", largest: int | None = None
    ) -> DataFrame:
        """Join `rows` to the lookup table on `keys`. Supports inner, left, semi and anti joins.

        The table is broadcast if it is within the session's broadcast threshold. Otherwise a sort-merge
        join is used, except for hot keys: their lookup rows, one per key, are broadcast to avoid a
        skewed shuffle. `largest` is a known upper bound on the number of rows per key.
        """
        return self._joined(
            rows, lambda df, lookup_df: df.join(lookup_df, self.keys, how), largest
        )

    def unmatched(self, rows: DataFrame, condition: Column) -> DataFrame:
        """Anti-join `rows` to the lookup table on `keys` and `condition`, using the same strategy as `join`."""
        aliases = {name: f"_other_{name}" for name in self.keys}
        conditions = [
            condition,
            *(F.col(name) == F.col(alias) for name, alias in aliases.items()),
        ]
        return self._joined(
            rows,
            lambda df, lookup_df: df.join(
                lookup_df.withColumnsRenamed(aliases), conditions, "anti"
            ),
        )

    def _joined(
        self,
        rows: DataFrame,
        join_func: Callable[[DataFrame, DataFrame], DataFrame],
        largest: int | None = None,
    ) -> DataFrame:
        lookup_df = self._keyed_like(rows)
        if self.size_bytes <= _broadcast_threshold(rows.sparkSession):
            return join_func(rows, F.broadcast(lookup_df))
        hot_groups = find_hot_groups(rows, self.keys, largest)
        if hot_groups is None:
            return join_func(rows, lookup_df.hint("merge"))
        ordinary_df = join_func(
            rows.where(~hot_groups.condition), lookup_df.hint("merge")
        )
        hot_df = join_func(
            rows.where(hot_groups.condition),
            F.broadcast(lookup_df.where(hot_groups.condition)),
        )
        return ordinary_df.unionByName(hot_df)

    def _keyed_like(self, rows: DataFrame) -> DataFrame:
        """Cast the lookup's join keys to their types in `rows`. Keys that fail the cast become null and never match."""
        lookup_types = dict(self.rows.dtypes)
        target_types = dict(rows.dtypes)
        casts = {
            name: F.col(name).try_cast(target_types[name])
            for name in self.keys
            if lookup_types[name] != target_types[name]
        }
        return self.rows.withColumns(casts) if casts else self.rows


def _byte_size_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the size in bytes of a value in a Spark row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "8",
                *(
                    _byte_size_sql(f"{value}.{quoted(field.name)}", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        items_size = f"aggregate({value}, 0L, (_sum, _item) -> _sum + {_byte_size_sql('_item', data_type.elementType)})"
        return f"8 + coalesce({items_size}, 0)"
    if isinstance(data_type, MapType):
        raise TypeError(f"the size of the map {value} cannot be measured")
    return "8"


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
