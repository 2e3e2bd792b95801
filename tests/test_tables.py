"""Tests for keyed tables backed by Parquet and by an embedded JDBC database."""

import math
from dataclasses import replace
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.building import make_df, hour, make_power_series, make_stored_row
from tests.comparing import collect_column, collect_sorted_rows
from tsquality.functions.numbers import overflows, to_stored_decimal
from tsquality.operators.keys import DuplicateKeyError
from tsquality.sources import folders
from tsquality.sources.database import (
    DATABASE_SETTING_PREFIX,
    Database,
    embedded_database,
    session_database,
)
from tsquality.sources.jdbc_table import JdbcTable
from tsquality.sources.layouts import SERIES_LAYOUT, SUMMARIES_LAYOUT
from tsquality.sources.parquet_table import ParquetTable

STORED_ROWS = [
    make_stored_row(1, 0, "1.5", True),
    make_stored_row(1, 30, None),
    make_stored_row(2, 0.123456, "-99999999.99", False),
]


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, SERIES_LAYOUT.columns, records)


@pytest.fixture
def in_folder(spark, tmp_path, rows):
    return filled(
        ParquetTable(spark, str(tmp_path / "series"), SERIES_LAYOUT), rows(*STORED_ROWS)
    )


@pytest.fixture
def in_database(spark, database, rows):
    return filled(
        JdbcTable(spark, database, "series", SERIES_LAYOUT), rows(*STORED_ROWS)
    )


@pytest.fixture(params=["in_folder", "in_database"])
def table(request):
    return request.getfixturevalue(request.param)


def filled(table, rows):
    table.create()
    assert table.read().isEmpty()
    table.append(rows)
    return table


def test_rounding_uses_shortest_decimal_representation(spark):
    values = [
        2.675,
        -0.005,
        1.005,
        99999999.994,
        99999999.995,
        -1e300,
        math.inf,
        math.nan,
        None,
    ]
    df = make_power_series(spark, values)
    df = df.withColumns(
        {"kept": to_stored_decimal("power_output"), "over": overflows("power_output")}
    )
    assert collect_column(df, "kept") == [
        *map(Decimal, ["2.68", "-0.01", "1.01", "99999999.99"]),
        *[None] * 5,
    ]
    assert collect_column(df, "int(over)") == [0, 0, 0, 0, 1, 1, 0, 0, 0]


def test_rows_round_trip_and_create_is_idempotent(table):
    table.create()
    assert collect_sorted_rows(table.read()) == STORED_ROWS


def test_read_near_returns_only_matching_days(table, rows):
    assert collect_sorted_rows(table.read_near(rows(make_stored_row(7, 24, "1")))) == [
        STORED_ROWS[1]
    ]
    assert table.read_near(rows()).isEmpty()


def test_append_new_is_idempotent(table, rows):
    for _ in range(2):
        table.append_new(rows(make_stored_row(1, 0, "9"), make_stored_row(3, 0, "9")))
        assert collect_sorted_rows(table.read()) == [
            *STORED_ROWS,
            make_stored_row(3, 0, "9"),
        ]


def test_upsert_replaces_rows_by_key(table, rows):
    table.upsert(rows(make_stored_row(1, 0, None), make_stored_row(3, 50, "9")))
    assert collect_sorted_rows(table.read()) == [
        make_stored_row(1, 0, None),
        *STORED_ROWS[1:],
        make_stored_row(3, 50, "9"),
    ]


def test_replace_all_removes_rows_from_other_days(table, rows):
    table.replace_all(rows(make_stored_row(3, 50, "9")))
    assert collect_sorted_rows(table.read()) == [make_stored_row(3, 50, "9")]
    table.replace_all(rows())
    assert table.read().isEmpty()


def test_failed_write_preserves_existing_rows(table):
    failing_df = table.read().withColumn(
        "is_anomaly", F.expr("if(turbine_id = 2, raise_error('stopped'), true)")
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace_all(failing_df)
    assert collect_sorted_rows(table.read()) == STORED_ROWS


def test_partition_overwrite_preserves_other_partitions(in_folder, rows, tmp_path):
    second_day_files = set(tmp_path.glob("series/day=2024-03-02/*.parquet"))
    in_folder.overwrite(
        rows(
            make_stored_row(5, 2, "1"),
            make_stored_row(4, 3, "1"),
            make_stored_row(5, 1, "1"),
        )
    )
    assert (
        second_day_files
        and set(tmp_path.glob("series/day=2024-03-02/*.parquet")) == second_day_files
    )
    (file,) = tmp_path.glob("series/day=2024-03-01/*.parquet")
    written_keys = [
        (row["turbine_id"], row["ts"].hour) for row in pq.read_table(file).to_pylist()
    ]
    assert written_keys == [(4, 3), (5, 1), (5, 2)]


def test_cleared_partition_is_empty_for_external_readers(spark, in_folder, rows):
    in_folder.overwrite(rows(STORED_ROWS[1]), covering=in_folder.partitions())
    assert collect_sorted_rows(spark.read.parquet(in_folder.path).drop("day")) == [
        STORED_ROWS[1]
    ]
    assert pq.read_table(in_folder.path).num_rows == 1


def test_parquet_table_rejects_duplicate_and_null_keys(in_folder, rows):
    with pytest.raises(DuplicateKeyError):
        in_folder.append_new(
            rows(make_stored_row(3, 0, "1"), make_stored_row(3, 0, "2"))
        )
    with pytest.raises(Exception, match="turbine_id must not be null"):
        in_folder.append(
            rows(make_stored_row(3, 0, "1"), make_stored_row(None, 0, "2"))
        )
    assert collect_sorted_rows(in_folder.read()) == STORED_ROWS


@pytest.mark.parametrize("renames_done", [0, 1, 2])
def test_interrupted_directory_swap_leaves_table_consistent(
    spark, in_folder, rows, monkeypatch, renames_done
):
    original_rename = folders._rename
    completed_renames = []
    new_rows = [make_stored_row(3, 50, "9")]

    def rename_or_fail(*args):
        if len(completed_renames) == renames_done:
            raise RuntimeError("stopped")
        completed_renames.append(original_rename(*args))

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(folders, "_rename", rename_or_fail)
        in_folder.replace_all(rows(*new_rows))
    expected = new_rows if renames_done == 2 else STORED_ROWS
    assert collect_sorted_rows(in_folder.read()) == expected
    in_folder.create()
    assert (
        collect_sorted_rows(spark.read.parquet(in_folder.path).drop("day")) == expected
    )


def test_jdbc_read_near_reads_in_parallel_and_skips_intervening_days(in_database, rows):
    later_rows = [make_stored_row(turbine, 24 * 400, "1") for turbine in range(3, 20)]
    in_database.append(rows(*later_rows))
    result_df = in_database.read_near(rows(STORED_ROWS[0], later_rows[0]))
    assert collect_sorted_rows(result_df) == [
        STORED_ROWS[0],
        STORED_ROWS[2],
        *later_rows,
    ]
    assert (
        result_df.select(F.spark_partition_id()).distinct().count()
        == in_database.database.connections
    )


def test_failed_initial_write_leaves_table_empty(spark, database, rows):
    table = JdbcTable(spark, database, "series", SERIES_LAYOUT)
    table.create()
    df = rows(
        *(make_stored_row(turbine, 0, "1") for turbine in range(400))
    ).repartition(4)
    with pytest.raises(Exception, match="stopped"):
        table.write(
            df.withColumn(
                "is_anomaly",
                F.expr("if(turbine_id = 399, raise_error('stopped'), true)"),
            )
        )
    assert table.is_empty()


def test_large_append_commits_one_turbine_range_per_transaction(in_database, rows):
    table = replace(
        in_database, database=replace(in_database.database, transaction_rows=4)
    )
    new_rows = [
        make_stored_row(turbine, hour_offset, "1")
        for turbine in range(3, 9)
        for hour_offset in range(3)
    ]
    table.append(rows(new_rows[-1]))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        table.append(rows(*new_rows))
    assert collect_sorted_rows(table.read()) == [
        *STORED_ROWS,
        *new_rows[:12],
        new_rows[-1],
    ]
    table.upsert(rows(*new_rows))
    assert collect_sorted_rows(table.read()) == [*STORED_ROWS, *new_rows]


def test_jdbc_read_latest_returns_latest_row_per_turbine(in_database):
    assert collect_sorted_rows(in_database.read_latest()) == STORED_ROWS[1:]


def test_write_modes(in_database, rows):
    new_row = make_stored_row(3, 0, "9")
    in_database.write(rows(new_row), "ignore")
    with pytest.raises(ValueError, match="already holds rows"):
        in_database.write(rows(new_row), "error")
    in_database.write(rows(new_row))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        in_database.write(rows(new_row, make_stored_row(4, 0, "9")))
    assert collect_sorted_rows(in_database.read()) == [*STORED_ROWS, new_row]
    in_database.write(rows(new_row), "overwrite")
    assert collect_sorted_rows(in_database.read()) == [new_row]


def test_rows_from_retried_task_are_deduplicated(spark, database, rows):
    table = JdbcTable(spark, database, "series", SERIES_LAYOUT)
    table.create()
    table.write(rows(*STORED_ROWS[:2], *STORED_ROWS[:2]))
    table.append(rows(STORED_ROWS[2], STORED_ROWS[2]))
    assert collect_sorted_rows(table.read()) == STORED_ROWS


def test_existing_table_keeps_its_column_names_and_types(spark, database, rows):
    with database.transaction(spark) as connection:
        connection.createStatement().executeUpdate(
            """CREATE TABLE readings ("turbine_id" INT NOT NULL, "timestamp" TIMESTAMP NOT NULL,
                "wind_speed" DECIMAL(10, 2), "wind_direction" DECIMAL(10, 2), "power_output" DECIMAL(10, 2),
                "is_anomaly" BOOLEAN, PRIMARY KEY ("turbine_id", "timestamp"))"""
        )
    existing_db = Database(
        database.url, database.properties, "TIMESTAMP", {"ts": "timestamp"}
    )
    table = filled(
        JdbcTable(spark, existing_db, "readings", SERIES_LAYOUT), rows(*STORED_ROWS)
    )
    assert table.read().dtypes == list(SERIES_LAYOUT.columns.items())
    assert collect_sorted_rows(table.read()) == STORED_ROWS
    assert collect_column(table.read_near(rows(STORED_ROWS[1])), "ts") == [hour(30)]


def test_summary_table_supports_sql_date_keys(spark, database):
    summary_rows = [
        (1, hour(24 * day).date(), None, None, Decimal(day), None) for day in range(20)
    ]
    sql_dates_db = Database(database.url, database.properties, "TIMESTAMP")
    table = filled(
        JdbcTable(spark, sql_dates_db, "summaries", SUMMARIES_LAYOUT),
        make_df(spark, SUMMARIES_LAYOUT.columns, summary_rows[:15]),
    )
    table.upsert(make_df(spark, SUMMARIES_LAYOUT.columns, summary_rows[10:]))
    assert collect_sorted_rows(table.read()) == summary_rows
    assert (
        collect_sorted_rows(
            table.read_near(make_df(spark, SUMMARIES_LAYOUT.columns, summary_rows[3:5]))
        )
        == summary_rows[3:5]
    )


def test_connection_failure_raises(spark):
    session = spark.newSession()
    session.conf.set(f"{DATABASE_SETTING_PREFIX}url", "jdbc:derby:memory:never_created")
    with session_database(session) as db, pytest.raises(
        Py4JJavaError, match="never_created"
    ):
        JdbcTable(session, db, "series", SERIES_LAYOUT).create()
