"""A keyed table stored as a plain partitioned Parquet folder that other tools can read.

Updates use Spark's dynamic partition overwrite to rewrite only the affected partitions. New files
are staged and swapped in when the job commits, so existing rows stay readable if the job fails or
loses executors. Concurrent writers are not supported.

Date partitions are always identified by Spark's string form of the date, because Java and Python
date objects cannot represent every date that a faulty clock may produce.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tsquality.functions.names import as_aliased_columns
from tsquality.functions.time import utc_date
from tsquality.operators.keys import require_unique
from tsquality.operators.skew import is_large, partitioned
from tsquality.sources.folders import (
    resolve_table_folder,
    new_staging_folder,
    finalize_swap,
    swap_table_folder,
)
from tsquality.sources.layouts import TableLayout, to_ddl_schema
from tsquality.workspace import list_folder, observed


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table at `path` with the given `layout`. Reads return no rows until the first write."""

    spark: SparkSession
    path: str
    layout: TableLayout

    def create(self) -> None:
        """Create the table folder if it does not exist. Restores the folder name after an interrupted `replace_all`."""
        finalize_swap(self.spark, self.path)
        self._writer(self._arranged(self._no_rows(), rebalance=False)).mode(
            "ignore"
        ).save(self.path)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. Files in pruned partitions are not listed."""
        selected = (
            self.partitions()
            if partitions is None
            else self.partitions().intersection(partitions)
        )
        if not selected:
            return self._no_rows()
        return self.spark.read.schema(to_ddl_schema(self.layout.columns)).parquet(
            *self._folders(selected)
        )

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the existing partitions that `rows` belong to."""
        return self.read(
            self.partitions_of(rows)
            if self.layout.split_by and self.partitions()
            else None
        )

    def partitions(self, since: str | None = None) -> set[str]:
        """List the existing partition values. For a daily table, `since` is an inclusive start date."""
        prefix = f"{self._partition_name}="
        names = list_folder(self.spark, self._folder)
        existing = {
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        }
        return {
            value
            for value in existing
            if since is None or _date_sort_key(value) >= _date_sort_key(since)
        }

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of `rows`, one per calendar day for a daily table."""
        partitions_df = rows.select(self.partition.alias("name")).distinct()
        return {row[0] for row in partitions_df.selectExpr("string(name)").collect()}

    def append(self, rows: DataFrame, rebalance: bool = True) -> None:
        """Append rows known to be new. Disabling `rebalance` avoids a shuffle but writes more, smaller files."""
        self._writer(self._arranged(rows, rebalance)).mode("append").save(self._folder)

    def append_new(self, rows: DataFrame) -> None:
        """Append only rows whose key is not already in the table, making the write idempotent.

        Raises `DuplicateKeyError` without writing anything if `rows` contains duplicate primary keys.
        """
        key_cols, row_count = list(self.layout.key), 0
        if self.layout.is_primary:
            row_count = rows.count()
            require_unique(rows, key_cols, row_count)
        if self.partitions():
            existing = self.read_near(rows)
            if self.layout.is_primary and is_large(
                self.spark, total_rows := row_count + existing.count()
            ):
                rows = partitioned(rows, key_cols, total_rows)
                existing = partitioned(existing, key_cols, total_rows)
            rows = rows.join(existing.hint("merge"), key_cols, "left_anti")
        self.append(rows)

    def upsert(self, rows: DataFrame) -> None:
        """Insert rows, replacing any existing rows with the same key."""
        incoming = self.layout.conform(rows).withColumn("_version", F.lit(1))
        versions = (
            self.read_near(rows).withColumn("_version", F.lit(0)).unionByName(incoming)
        )
        latest_aggs = {
            name: F.max_by(name, "_version")
            for name in self.layout.columns
            if name not in self.layout.key
        }
        self.overwrite(
            versions.groupBy(*self.layout.key).agg(*as_aliased_columns(latest_aggs))
        )

    def overwrite(self, rows: DataFrame, covering: Collection[str] = ()) -> None:
        """Overwrite the partitions that `rows` belong to, plus any listed in `covering`.

        Dynamic partition overwrite only replaces partitions that receive rows, so any partition in
        `covering` that receives none is overwritten separately with an empty Parquet file.
        """
        target_partitions = self.partitions().intersection(covering)
        if not target_partitions:
            self._replace_partitions(self._arranged(rows))
            return
        partition_values = F.collect_set(self._partition_name).cast("array<string>")
        prepared_df, observation = observed(
            self._arranged(rows), names=partition_values
        )
        self._replace_partitions(prepared_df)
        for folder in self._folders(
            target_partitions.difference(observation.get["names"])
        ):
            self._no_rows().write.mode("overwrite").parquet(folder)

    def replace_all(self, rows: DataFrame) -> None:
        """Replace the whole table with `rows` via a staging folder. The old folder is kept alongside as a backup."""
        staging_table = replace(self, path=new_staging_folder(self.path))
        staging_table.append(rows)
        swap_table_folder(self.spark, self.path, staging_table.path)

    @property
    def _folder(self) -> str:
        return resolve_table_folder(self.spark, self.path)

    @property
    def _partition_name(self) -> str:
        return "day" if self.layout.is_daily else "part"

    @property
    def partition(self) -> Column:
        """The expression for a row's partition value, which is its UTC date for a daily table."""
        source_col = self.layout.split_by
        if source_col is None:
            return F.lit("all")
        return (
            utc_date(source_col)
            if self.layout.columns[source_col] == "timestamp"
            else F.col(source_col)
        )

    def _folders(self, partitions: Collection[str]) -> list[str]:
        prefix = f"{self._folder}/{self._partition_name}="
        return [prefix + value for value in sorted(partitions)]

    def _no_rows(self) -> DataFrame:
        null_exprs = {
            name: f"cast(NULL AS {dtype})"
            for name, dtype in self.layout.columns.items()
        }
        return (
            self.spark.range(1, numPartitions=1)
            .select(*as_aliased_columns(null_exprs))
            .where("false")
        )

    def _arranged(self, rows: DataFrame, rebalance: bool = True) -> DataFrame:
        """Prepare rows for writing. A null primary key fails the write; rebalancing keeps files reasonably sized."""
        rows = self.layout.conform(rows)
        for name in self.layout.key if self.layout.is_primary else ():
            rows = rows.withColumn(
                name,
                F.coalesce(
                    name, F.raise_error(f"the key column {name} must not be null")
                ),
            )
        rows = rows.withColumn(self._partition_name, self.partition)
        return rows.hint("rebalance", self._partition_name) if rebalance else rows

    def _writer(self, prepared_df: DataFrame) -> DataFrameWriter:
        sorted_df = prepared_df.sortWithinPartitions(
            self._partition_name, *self.layout.key
        )
        return sorted_df.write.format("parquet").partitionBy(self._partition_name)

    def _replace_partitions(self, prepared_df: DataFrame) -> None:
        self._writer(prepared_df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self._folder)


def _date_sort_key(day: str) -> list[int]:
    return [int(part) for part in day.rsplit("-", 2)]
