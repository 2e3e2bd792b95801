"""Helpers for storing intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tsquality.functions.names import as_aliased_columns

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="tsquality-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def generate_unique_name(prefix: str) -> str:
    """Generate a folder or database table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[-16:]}"


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the active scratch folder, or under the shared folder if there is none."""
    return f"{_scratch_folder.get() or get_shared_folder(spark)}/{generate_unique_name(prefix)}"


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's direct children on any Hadoop file system. Return `[]` if it does not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Scope the block's `generate_unique_path` calls to a new scratch folder that is deleted on exit.

    DataFrames built inside the block must not be used after it.
    """
    folder = generate_unique_path(spark, "scratch")
    token = _scratch_folder.set(folder)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        fs, path = resolve_hadoop_path(spark, folder)
        fs.delete(path, True)


def resolve_hadoop_path(spark: SparkSession, folder: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for `folder`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def write_table(rows: DataFrame, prefix: str, **options: str) -> DataFrame:
    """Write `rows` to a new Parquet table in the shared folder and read it back."""
    path = generate_unique_path(rows.sparkSession, prefix)
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute a large result once, truncating its lineage so it no longer depends on its source tables.

    For speed, timestamps are stored as epoch microseconds and Parquet dictionary encoding is disabled.
    """
    options = {"parquet.enable.dictionary": "false"}
    return _store_with_epoch_micros(
        rows, lambda encoded_rows: write_table(encoded_rows, "rows", **options)
    )


def materialize_bucketed(
    rows: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Materialize `rows` bucketed by `keys`, so that windows, aggregations and joins on those keys avoid a shuffle.

    Spark tracks bucketing only for catalog tables. The catalog entry is dropped immediately, leaving the data files.
    """
    spark = rows.sparkSession
    table_name = generate_unique_name("buckets")
    # The path must be fully qualified, as the catalog resolves relative paths against the warehouse directory.
    fs, path = resolve_hadoop_path(spark, generate_unique_path(spark, "buckets"))

    def write_bucketed(encoded_rows: DataFrame) -> DataFrame:
        encoded_rows.write.bucketBy(num_buckets, *keys).saveAsTable(
            table_name, "parquet", path=fs.makeQualified(path).toString()
        )
        try:
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    return _store_with_epoch_micros(rows, write_bucketed)


def _store_with_epoch_micros(
    rows: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    timestamp_columns = [name for name, dtype in rows.dtypes if dtype == "timestamp"]
    stored = store(
        rows.withColumns({name: F.unix_micros(name) for name in timestamp_columns})
    )
    return stored.withColumns(
        {name: F.timestamp_micros(name) for name in timestamp_columns}
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a result with one row per group. This is faster to write than `materialize`, but slower to read."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def observed(
    rows: DataFrame, /, **metrics: Column | str
) -> tuple[DataFrame, Observation]:
    """Attach an `Observation` that collects the aggregate `metrics` during the next action on `rows`."""
    observation = Observation()
    return rows.observe(observation, *as_aliased_columns(metrics)), observation


def materialize_with(
    rows: DataFrame, /, **metrics: Column | str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and collect `metrics` in the job's final stage, where retried tasks count only once."""
    rows, observation = observed(rows, **metrics)
    return materialize(rows), observation.get


def checkpoint_with(
    rows: DataFrame, /, **metrics: Column | str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and collect `metrics` in the same way as `materialize_with`."""
    rows, observation = observed(rows, **metrics)
    return checkpoint(rows), observation.get


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results, or raise the first error."""
    wrap_thread_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, wrap_thread_target(action))
            for action in actions
        ]
        return [future.result() for future in futures]
