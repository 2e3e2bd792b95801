"""Tests for appending batches too large to process with one task per core."""

import pytest

from tests.building import messages
from tests.comparing import assert_results_equal
from tsquality.operators.keys import DuplicateKeyError
from tsquality.operators.skew import SMALL_GROUP_SETTING, TASK_ROWS_SETTING
from tsquality.sources.layouts import SERIES_LAYOUT
from tsquality.sources.messages import get_latest_messages, prepare_series_readings
from tsquality.sources.parquet_table import ParquetTable
from tsquality.workspace import materialize

# Skewed input: turbine 0 sends half of the messages, all versions of just three readings.
INPUT_ROWS = [(i, i % 2 * (i % 50), i % 3, i % 7 or None) for i in range(300)]


@pytest.fixture
def cramped(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "20")
    session.conf.set(SMALL_GROUP_SETTING, "20")
    return session


def test_large_batch_is_deduplicated_in_bounded_partitions(spark, cramped):
    default_df, bounded_df = (
        get_latest_messages(
            messages(session, *INPUT_ROWS), "reading_id", "power_output"
        )
        for session in (spark, cramped)
    )
    assert bounded_df.rdd.getNumPartitions() >= len(INPUT_ROWS) / 20
    assert_results_equal(bounded_df, default_df)


def test_large_append_skips_existing_rows_and_rejects_duplicate_keys(cramped, tmp_path):
    table = ParquetTable(cramped, str(tmp_path / "series"), SERIES_LAYOUT)
    batch_df = materialize(prepare_series_readings(messages(cramped, *INPUT_ROWS)))
    table.append(batch_df.where("turbine_id < 20"))
    table.append_new(batch_df)
    with pytest.raises(DuplicateKeyError):
        table.append_new(batch_df.union(batch_df).union(batch_df))
    table.append_new(
        batch_df.union(batch_df.withColumn("turbine_id", batch_df.turbine_id + 100))
    )
    assert_results_equal(table.read().where("turbine_id < 100"), batch_df)
    assert table.read().count() == 2 * batch_df.count()
