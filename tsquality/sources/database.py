"""JDBC connection settings and transaction handling for a relational database."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field, replace
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tsquality.workspace import generate_unique_name

DATABASE_SETTING_PREFIX = "spark.tsquality.database."

# Supported column types for timestamps. BIGINT is for databases without a timezone-aware type: timestamps
# are stored as epoch microseconds and dates as epoch days. A plain TIMESTAMP stores the JVM's local time,
# so it requires all JVMs to run in UTC.
INSTANT_TYPES = ("TIMESTAMP WITH TIME ZONE", "BIGINT", "TIMESTAMP")


@dataclass(frozen=True)
class Database:
    """Connection settings. `properties` pass through to JDBC; `column_names` maps library names to database columns."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    instant_type: str = "TIMESTAMP WITH TIME ZONE"
    column_names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    batch_size: int = 10_000
    transaction_rows: int = 1_000_000

    def __post_init__(self) -> None:
        if self.instant_type not in INSTANT_TYPES:
            raise ValueError(
                f"instant_type must be one of {INSTANT_TYPES}, not {self.instant_type!r}"
            )

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Database:
        """Build from settings. Unknown keys become JDBC properties; `password_env` names the password's env variable."""
        properties = dict(settings)
        if "password_env" in properties:
            properties["password"] = os.environ[properties.pop("password_env")]
        kwargs = {
            name: properties.pop(name)
            for name in ("url", "instant_type", "column_names")
            if name in properties
        }
        int_fields = ("connections", "batch_size", "transaction_rows")
        kwargs |= {
            name: int(properties.pop(name)) for name in int_fields if name in properties
        }
        return cls(
            properties={name: str(value) for name, value in properties.items()},
            **kwargs,
        )

    @property
    def options(self) -> dict[str, Any]:
        """Options for Spark's JDBC data source."""
        defaults = {
            "numPartitions": self.connections,
            "batchsize": self.batch_size,
            "fetchsize": self.batch_size,
        }
        return {**defaults, **self.properties, "url": self.url}

    def connect(self, spark: SparkSession) -> Any:
        """Open a new `java.sql.Connection` for statements that Spark's JDBC data source cannot execute."""
        jvm = spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        if "driver" not in self.properties:
            return jvm.java.sql.DriverManager.getConnection(self.url, properties)
        connection = getattr(jvm, self.properties["driver"])().connect(
            self.url, properties
        )
        if connection is None:
            raise ValueError(
                "the configured JDBC class does not accept the configured URL"
            )
        return connection

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Any]:
        """Yield a connection in a transaction that commits on success and rolls back on error."""
        connection = self.connect(spark)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an in-memory Derby database and drop it on exit. It is visible only to this process."""
    if not spark._jsc.isLocal():
        raise RuntimeError(
            f"executors cannot reach an embedded database: set {DATABASE_SETTING_PREFIX}url"
        )
    database = Database(
        url=f"jdbc:derby:memory:{generate_unique_name('tsquality')}",
        properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"},
        instant_type="BIGINT",
    )
    replace(database, url=f"{database.url};create=true").connect(spark).close()
    try:
        yield database
    finally:
        # Derby raises an exception even when the drop succeeds.
        with suppress(Py4JJavaError):
            replace(database, url=f"{database.url};drop=true").connect(spark)


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by `spark.tsquality.database.*`, falling back to an embedded one."""
    settings = {
        name.removeprefix(DATABASE_SETTING_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(DATABASE_SETTING_PREFIX)
    }
    if settings:
        yield Database.from_settings(settings)
    else:
        with embedded_database(spark) as database:
            yield database
