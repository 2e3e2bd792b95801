"""Tests for selecting the rows within a recompute scope's time ranges."""

import re

from tests.building import make_df, hour, messages
from tests.comparing import collect_sorted_rows
from tsquality.series import POWER
from tsquality.sources.messages import message_log_layout
from tsquality.sources.parquet_table import ParquetTable
from tsquality.streaming import continuous
from tsquality.streaming.revision import RecomputeScope


def make_session_without_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def count_power_shuffles(df, capsys) -> int:
    df.explain("formatted")
    return len(
        re.findall(
            r"^\(\d+\) Exchange\nInput .*power_output",
            capsys.readouterr().out,
            re.MULTILINE,
        )
    )


def test_range_join_and_windows_share_one_shuffle(spark, tmp_path, capsys):
    session = make_session_without_broadcast(spark)
    message_log = ParquetTable(
        session, str(tmp_path / "log"), message_log_layout(POWER)
    )
    message_log.append(
        messages(
            session,
            *(
                (hour_offset, 1, hour_offset, 1.0)
                for hour_offset in (0, 23, 24, 47, 48, 95)
            ),
            (99, 2, 0, 1.0)
        )
    )
    time_ranges = [(1, hour(0), hour(24)), (1, hour(48), hour(96))]
    scope = RecomputeScope(
        make_df(
            session,
            "turbine_id bigint, start_ts timestamp, end_ts timestamp",
            time_ranges,
        )
    )
    numbered_df = scope.grouped(message_log).numbered("number").rows
    assert count_power_shuffles(numbered_df, capsys) == 1
    assert collect_sorted_rows(numbered_df.select("reading_id", "number")) == [
        (0, 0),
        (23, 1),
        (48, 0),
        (95, 1),
    ]
    with_boundaries_df = (
        scope.grouped(message_log, scope.borders(message_log)).numbered("number").rows
    )
    assert collect_sorted_rows(with_boundaries_df.select("reading_id", "number")) == [
        (0, 0),
        (23, 1),
        (24, 2),
        (47, 0),
        (48, 1),
        (95, 2),
    ]


def test_gap_fill_job_shuffles_message_log_once(spark, tmp_path, capsys, monkeypatch):
    session = make_session_without_broadcast(spark)
    shuffle_counts = []
    original_checkpoint = continuous.checkpoint

    def checkpoint_spy(df):
        shuffle_counts.append(count_power_shuffles(df, capsys))
        return original_checkpoint(df)

    monkeypatch.setattr(continuous, "checkpoint", checkpoint_spy)
    job = continuous.GapFills(session, str(tmp_path))
    job.apply(messages(session, (1, 1, 22, 1.0), (2, 1, 24, 3.0)), 0)
    assert shuffle_counts == [1]
    assert collect_sorted_rows(job.fills.read()) == [(1, hour(23), 2, 1)]
