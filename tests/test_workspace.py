"""Tests for materializing intermediate results to shared storage."""

from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tsquality.workspace import (
    checkpoint_with,
    run_concurrently,
    materialize,
    materialize_with,
    scratch_space,
    get_shared_folder,
)


def list_input_files(df) -> list[Path]:
    return [Path(file.removeprefix("file://")) for file in df.inputFiles()]


@pytest.mark.parametrize("store", [materialize_with, checkpoint_with])
def test_materialization_preserves_rows_and_returns_metrics(spark, store):
    rows = [(1, datetime(1, 1, 1)), (2, datetime(2024, 11, 3, 5, 30, 0, 1)), (3, None)]
    stored_df, metrics = store(
        make_df(spark, "id int, ts timestamp", rows), times="count(ts)"
    )
    assert collect_sorted_rows(stored_df) == rows
    assert metrics == {"times": 2}


def test_scratch_space_deletes_only_its_own_files(spark):
    external_files = list_input_files(materialize(spark.range(3)))
    with scratch_space(spark):
        (scratch_files,) = run_concurrently(
            spark, lambda: list_input_files(materialize(spark.range(3)))
        )
        assert scratch_files and all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in scratch_files
        )
    assert not any(file.exists() for file in scratch_files)
    assert all(file.exists() for file in external_files)


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
