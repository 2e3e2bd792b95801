"""Read and write a keyed table in a relational database over JDBC.

Spark commits JDBC writes per task and may retry a task whose rows are already committed, so changes
go to a staging table first. Appends and upserts then apply them in size-limited transactions that
never split a series, so a failure cannot leave a gap before a series' latest row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tsquality.functions.names import quoted
from tsquality.functions.time import DAY, to_micros, utc_date
from tsquality.sources.database import Database
from tsquality.sources.layouts import TableLayout
from tsquality.workspace import generate_unique_name

WRITE_MODES = ("append", "overwrite", "ignore", "error")

_PARTITIONABLE_TYPES = ("int", "bigint", "date", "timestamp")

# Convert timestamps to and from epoch microseconds, and dates to and from epoch days.
_TO_EPOCH = {"timestamp": F.unix_micros, "date": F.unix_date}
_FROM_EPOCH = {"timestamp": F.timestamp_micros, "date": F.date_from_unix_date}


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC table whose last primary key column is the layout's `split_by` timestamp or date."""

    spark: SparkSession
    database: Database
    name: str
    layout: TableLayout

    def create(self) -> None:
        """Create the table with its primary key if it does not exist."""
        schema, _, table = self.name.rpartition(".")
        with self.database.transaction(self.spark) as connection:
            metadata = connection.getMetaData()
            fold_case = (
                str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
            )
            exists = metadata.getTables(
                None,
                fold_case(schema) or connection.getSchema(),
                fold_case(table),
                None,
            ).next()
        if not exists:
            primary_key = self._list(*self.layout.key)
            self._execute(
                f"CREATE TABLE {self.name} ({self._definitions}, PRIMARY KEY ({primary_key}))"
            )

    def read(self) -> DataFrame:
        """Read all rows over parallel connections, partitioned by time range."""
        return self._from_database(self._divided_by(self.layout.split_by))

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the stored rows for the dates in `df` in parallel, pushing the date filter down to the database."""
        time_col = self.layout.split_by
        epoch_day = F.unix_date(
            utc_date(time_col)
            if self.layout.columns[time_col] == "timestamp"
            else F.col(time_col)
        )
        days = {
            day
            for (day,) in df.select(epoch_day.alias("day"))
            .dropna()
            .distinct()
            .collect()
        }
        next_days = {day + 1 for day in days}
        db_col = quoted(self._stored_name(time_col))
        range_predicates = [
            f"{db_col} >= {self._start_of(start_day)} AND {db_col} < {self._start_of(end_day)}"
            for start_day, end_day in zip(
                sorted(days - next_days), sorted(next_days - days)
            )
        ]
        partition_col = next(
            key
            for key in self.layout.key
            if self.layout.columns[key] in _PARTITIONABLE_TYPES
        )
        return self._from_database(
            self._divided_by(partition_col).where(
                " OR ".join(range_predicates) or "false"
            )
        )

    def read_latest(self) -> DataFrame:
        """Read the latest row of each series. The query runs in the database, so only those rows are transferred."""
        series_cols = self._list(*self.layout.key[:-1])
        time_col = self._list(self.layout.key[-1])
        latest_query = f"SELECT {series_cols}, MAX({time_col}) AS {time_col} FROM {self.name} GROUP BY {series_cols}"
        query = f"SELECT t.* FROM ({latest_query}) m JOIN {self.name} t ON {self._same_key('m', 't')}"
        return self._from_database(self._reader(f"({query}) latest").load())

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        with self.database.transaction(self.spark) as connection:
            statement = connection.createStatement()
            statement.setMaxRows(1)
            return not statement.executeQuery(f"SELECT 1 FROM {self.name}").next()

    def write(self, df: DataFrame, mode: str = "append") -> None:
        """Write `df` using a Spark save mode, which applies if the table is non-empty. The table definition is kept.

        The write is atomic. An append fails if any row's primary key already exists.
        """
        if mode not in WRITE_MODES:
            raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
        if mode == "overwrite":
            self.replace_all(df)
        elif mode == "append" or self.is_empty():
            with self._staged(df) as staging:
                self._execute(self._insert(staging))
        elif mode == "error":
            raise ValueError(f"table {self.name} already holds rows")

    def append(self, df: DataFrame) -> None:
        """Insert rows whose keys are known not to exist in the table."""
        with self._staged(df) as staging:
            for predicate, bounds in self._ranges(staging):
                self._execute(
                    f"{self._insert(staging)} WHERE {predicate}", values=bounds
                )

    def append_new(self, df: DataFrame) -> None:
        """Insert only rows whose keys are not already in the table, making the append idempotent."""
        key_exists = (
            f"EXISTS (SELECT 1 FROM {self.name} t WHERE {self._same_key('s', 't')})"
        )
        with self._staged(df) as staging:
            for predicate, bounds in self._ranges(staging):
                self._execute(
                    f"{self._insert(staging)} WHERE {predicate} AND NOT {key_exists}",
                    values=bounds,
                )

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing any existing rows with the same primary key."""
        with self._staged(df) as staging:
            for predicate, bounds in self._ranges(staging):
                is_matched = f"EXISTS (SELECT 1 FROM {staging} s WHERE {predicate} AND {self._same_key('s', self.name)})"
                insert_sql = f"{self._insert(staging)} WHERE {predicate}"
                self._execute(
                    f"DELETE FROM {self.name} WHERE {is_matched}",
                    insert_sql,
                    values=bounds,
                )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the table's contents with `df` in a single transaction."""
        with self._staged(df) as staging:
            self._execute(f"DELETE FROM {self.name}", self._insert(staging))

    def _ranges(self, staging: str) -> Iterator[tuple[str, list[Any]]]:
        """Yield a predicate and bind values per batch of about `transaction_rows` staged rows, never splitting a series."""
        self._execute(
            f"CREATE INDEX {generate_unique_name('staged')} ON {staging} ({self._list(*self.layout.key)})"
        )
        series_col = f"s.{self._list(self.layout.key[0])}"
        batch_end_clause = f"ORDER BY {series_col} OFFSET {self.database.transaction_rows - 1} ROWS FETCH FIRST ROW ONLY"
        remaining_predicate = f"{series_col} IS NOT NULL"
        bind_values = []
        while True:
            with self.database.transaction(self.spark) as connection:
                query = f"SELECT {series_col} FROM {staging} s WHERE {remaining_predicate} {batch_end_clause}"
                result_set = _prepare_statement(
                    connection, query, bind_values
                ).executeQuery()
                upper_bound = result_set.getObject(1) if result_set.next() else None
            if upper_bound is None:
                yield remaining_predicate, bind_values
                return
            yield f"{remaining_predicate} AND {series_col} <= ?", [
                *bind_values,
                upper_bound,
            ]
            remaining_predicate = f"{series_col} > ?"
            bind_values = [upper_bound]

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Load `df` into a temporary staging table. It has no primary key, so task retries cannot violate one."""
        staging = generate_unique_name(self.name)
        self._execute(f"CREATE TABLE {staging} ({self._definitions})")
        try:
            self._send(df, staging)
            yield staging
        finally:
            self._execute(f"DROP TABLE {staging}")

    def _send(self, df: DataFrame, table: str) -> None:
        db_cols = (
            self._to_database(name, F.col(name)).alias(self._stored_name(name))
            for name in self.layout.columns
        )
        writer = self.layout.conform(df).select(*db_cols).write.format("jdbc")
        writer.options(**self.database.options, dbtable=table).mode("append").save()

    def _insert(self, staging: str) -> str:
        columns = self._list(*self.layout.columns)
        return f"INSERT INTO {self.name} ({columns}) SELECT DISTINCT {columns} FROM {staging} s"

    def _execute(self, *statements: str, values: Sequence[Any] = ()) -> None:
        with self.database.transaction(self.spark) as connection:
            for statement in statements:
                _prepare_statement(connection, statement, values).executeUpdate()

    def _divided_by(self, partition_col: str) -> DataFrame:
        """Read the raw table, range-partitioned on `partition_col` with one partition per connection."""
        db_col = self._list(partition_col)
        bounds_query = f"(SELECT MIN({db_col}) AS low, MAX({db_col}) AS high FROM {self.name}) span"
        lower_bound, upper_bound = self._reader(bounds_query).load().first()
        reader = self._reader(self.name)
        if lower_bound != upper_bound:
            reader = reader.options(
                partitionColumn=db_col,
                lowerBound=str(lower_bound),
                upperBound=str(upper_bound),
            )
        return reader.load()

    def _start_of(self, epoch_day: int) -> str:
        """Return SQL for the start of `epoch_day` in the time column's storage type."""
        time_col = self.layout.split_by
        is_timestamp = self.layout.columns[time_col] == "timestamp"
        epoch_value = epoch_day * to_micros(DAY) if is_timestamp else epoch_day
        if self._is_counted(time_col):
            return f"{epoch_value}L"
        return (
            f"timestamp_micros({epoch_value}L)"
            if is_timestamp
            else f"date_from_unix_date({epoch_value})"
        )

    def _reader(self, relation: str) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **self.database.options, dbtable=relation
        )

    @property
    def _definitions(self) -> str:
        return ", ".join(
            f"{self._list(name)} {self._stored_type(name)}{' NOT NULL' if name in self.layout.key else ''}"
            for name in self.layout.columns
        )

    def _stored_type(self, name: str) -> str:
        dtype = self.layout.columns[name]
        return (
            self.database.instant_type
            if dtype == "timestamp" or self._is_counted(name)
            else dtype.upper()
        )

    def _stored_name(self, name: str) -> str:
        return self.database.column_names.get(name, name)

    def _list(self, *names: str) -> str:
        return ", ".join(f'"{self._stored_name(name)}"' for name in names)

    def _same_key(self, left: str, right: str) -> str:
        return " AND ".join(
            f"{left}.{self._list(name)} = {right}.{self._list(name)}"
            for name in self.layout.key
        )

    def _is_counted(self, name: str) -> bool:
        return (
            self.database.instant_type == "BIGINT"
            and self.layout.columns[name] in _TO_EPOCH
        )

    def _to_database(self, name: str, value: Column) -> Column:
        return (
            _TO_EPOCH[self.layout.columns[name]](value)
            if self._is_counted(name)
            else value
        )

    def _from_database(self, stored: DataFrame) -> DataFrame:
        def decode_column(name: str) -> Column:
            value = F.col(self._stored_name(name))
            return (
                _FROM_EPOCH[self.layout.columns[name]](value)
                if self._is_counted(name)
                else value
            ).alias(name)

        return self.layout.conform(
            stored.select(*map(decode_column, self.layout.columns))
        )


def _prepare_statement(connection: Any, statement: str, values: Sequence[Any]) -> Any:
    prepared = connection.prepareStatement(statement)
    for index, value in enumerate(values, 1):
        prepared.setObject(index, value)
    return prepared
