"""Schemas, keys and partitioning of the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tsquality.functions.names import quoted
from tsquality.functions.numbers import STORED_TYPE
from tsquality.operators.summary import statistic_names
from tsquality.series import MEASURES


def to_ddl_schema(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class TableLayout:
    """A table's column names and SQL types, key columns and partition column.

    A timestamp or date `split_by` column partitions the table by UTC day; any other type partitions by value.
    If `is_primary` is set, the key must be unique and non-null. Otherwise, as in a quarantine table, the key
    is only used to detect rows that are already stored.
    """

    columns: Mapping[str, str]
    key: tuple[str, ...]
    split_by: str | None = None
    is_primary: bool = True

    @property
    def is_daily(self) -> bool:
        return self.columns.get(self.split_by) in ("timestamp", "date")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns and cast them to its types. Decimal overflow yields null."""
        return df.selectExpr(
            *(
                f"{'try_cast' if dtype.startswith('decimal') else 'cast'}({quoted(name)} AS {dtype}) AS {quoted(name)}"
                for name, dtype in self.columns.items()
            )
        )


SERIES_LAYOUT = TableLayout(
    {
        "turbine_id": "bigint",
        "ts": "timestamp",
        **dict.fromkeys(MEASURES, STORED_TYPE),
        "is_anomaly": "boolean",
    },
    key=("turbine_id", "ts"),
    split_by="ts",
)

SUMMARIES_LAYOUT = TableLayout(
    {
        "turbine_id": "bigint",
        "stat_date": "date",
        **dict.fromkeys(statistic_names("power_output"), STORED_TYPE),
    },
    key=("turbine_id", "stat_date"),
    split_by="stat_date",
)
