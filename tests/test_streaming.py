"""Stream jobs: late and corrected rows, and batches that fail half way."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from operator import attrgetter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    make_arrow_table,
    make_csv_line,
    make_df,
    hour,
    make_message,
    make_stored_row,
    write_snapshot,
)
from tests.comparing import (
    assert_rows_equal,
    assert_results_equal,
    collect_column,
    collect_sorted_rows,
    run_sql,
)
from tsquality import TURBINES
from tsquality.operators.summary import summarise_days
from tsquality.plans import streams_sql
from tsquality.sources.layouts import SERIES_LAYOUT
from tsquality.sources.messages import MESSAGE_COLUMNS
from tsquality.sources.parquet_table import ParquetTable
from tsquality.streaming.continuous import ContinuousLoad, GapFills, ReportingPeriods
from tsquality.streaming.daily import AnomalyAlerts, DailySummaries
from tsquality.streaming.landing import (
    FileIngest,
    LatestMarks,
    NewestReadings,
    OutlierAlerts,
)

HISTORY = [make_stored_row(1, -number, str(number)) for number in range(1, 9)]


def send_and_process_batch(job, inbox, rows: list[tuple]) -> None:
    """Let one more file of messages arrive, and run the job until it has caught up."""
    inbox.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(MESSAGE_COLUMNS, rows),
        inbox / f"{len(list(inbox.iterdir()))}.parquet",
    )
    job.catch_up(str(inbox))


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def arrive(tmp_path):
    return lambda job, *rows: send_and_process_batch(
        job, tmp_path / "inbox", [make_message(*row) for row in rows]
    )


def test_a_correction_withdraws_the_last_alert(spark, folder, arrive):
    job = AnomalyAlerts(spark, folder)
    arrive(job, *((number, 1, number, 1.0) for number in range(9)), (9, 1, 9, 50.0))
    assert collect_column(job.results.read(), "power_output") == [50]
    arrive(job, (10, 1, 9, 1.0))
    assert job.results.read().isEmpty()


def test_fills_appear_change_and_go(spark, folder, arrive):
    job = GapFills(spark, folder)
    arrive(job, (1, 1, 22, 1.0), (2, 1, 25, 4.0))
    assert_rows_equal(job.fills.read(), [(1, hour(23), 2, 2), (1, hour(24), 3, 2)])
    arrive(job, (3, 1, 24.5, 9.0))
    assert_rows_equal(job.fills.read(), [(1, hour(23), 5, 1)])
    arrive(job, (4, 1, 24.5, None), (5, 1, 25, None))
    assert job.fills.read().isEmpty()


def test_a_late_row_joins_two_periods(spark, folder, arrive):
    job = ReportingPeriods(spark, folder)
    arrive(job, (1, 1, 23, None), (2, 1, 26, None))
    assert len(collect_sorted_rows(job.periods.read())) == 2
    arrive(job, (3, 1, 24.5, None))
    assert collect_sorted_rows(job.periods.read()) == [(1, hour(23), hour(26))]


def test_marks_and_fences_stay_as_they_were_at_the_first_start(spark, folder, arrive):
    ContinuousLoad(spark, folder, make_df(spark, SERIES_LAYOUT.columns, HISTORY))
    restarted = ContinuousLoad(
        spark,
        folder,
        make_df(spark, SERIES_LAYOUT.columns, [make_stored_row(1, 50, "900")]),
    )
    arrive(
        restarted,
        (1, 1, -1, 7.0),
        (2, 1, 0, 1.0),
        (3, 1, 1, 900.0),
        (4, 1, 2, 3.0),
        (5, None, 3, 1.0),
    )
    assert collect_column(restarted.series.read(), "power_output") == [1, 2, 3]
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/quarantine").select("reading_id")
    ) == [(5,)]


@pytest.fixture(params=["series", "fills"])
def filling(request, spark, folder):
    """Each of the two jobs that fill, with a function that gives its power at an hour."""
    if request.param == "fills":
        job = GapFills(spark, folder)
    else:
        job = ContinuousLoad(
            spark, folder, make_df(spark, SERIES_LAYOUT.columns, HISTORY)
        )

    def power_at(number: int) -> float:
        rows = collect_sorted_rows(
            getattr(job, request.param).read().drop("wind_speed", "wind_direction")
        )
        return {time: power for _, time, power, _ in rows}[hour(number)]

    return job, power_at


def list_day_partition_files(tmp_path, number: int) -> set:
    """The files of all the job's tables for the day that holds this hour."""
    return set(tmp_path.glob(f"job/*/day={hour(number).date()}/*.parquet"))


def test_a_dead_sensor_rewrites_old_days_only_when_it_returns(
    filling, arrive, tmp_path
):
    job, power_at = filling
    arrive(job, (1, 1, 0, 1.0), (2, 1, 100, None))
    first_day = list_day_partition_files(tmp_path, 0)
    arrive(job, (3, 1, 150, None))
    assert first_day and list_day_partition_files(tmp_path, 0) == first_day
    arrive(job, (4, 1, 200, 3.0))
    assert power_at(50) == 1.5


def test_a_very_late_row_leaves_the_days_since_alone(filling, arrive, tmp_path):
    job, power_at = filling
    arrive(job, *((day, 1, 24 * day, 1.0) for day in range(12)))
    between = list_day_partition_files(tmp_path, 24 * 7)
    arrive(job, (20, 1, 24 * 2, 3.0), (21, 1, 24 * 12, 5.0))
    assert between and list_day_partition_files(tmp_path, 24 * 7) == between
    assert [power_at(24 * day + 12) for day in (1, 2, 3, 11)] == [2, 2, 1, 3]


def test_a_file_lands_once_though_its_batch_is_repeated(spark, folder, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "a.csv").write_text(
        f"{make_csv_line(1, 0, 1)}\n{make_csv_line(1, 0, 1)}\nbroken"
    )
    with pytest.raises(StreamingQueryException, match="stopped"):
        with_failure_before_commit(FileIngest)(spark, folder).catch_up(str(inbox))
    (inbox / "b.csv").write_text(make_csv_line(1, 1, 2))
    (inbox / "c.csv").write_text("")
    job = FileIngest(spark, folder)
    job.catch_up(str(inbox), maxFilesPerTrigger="1")
    assert collect_column(job.landed.read(), "power_output") == [1, 1, 2]
    assert job.quarantine.read().count() == 1


@pytest.mark.parametrize(
    ("job_class", "table"), [(FileIngest, "landed"), (NewestReadings, "readings")]
)
def test_a_file_of_any_age_lands_exactly_once(
    spark, folder, tmp_path, job_class, table
):
    inbox = tmp_path / "inbox"
    job = job_class(spark, folder)
    inbox.mkdir()
    for number, age_days in enumerate([0, 30, 15_000]):
        file = inbox / str(number)
        if job_class is FileIngest:
            file.write_text(make_csv_line(1, number, number))
        else:
            pq.write_table(
                make_arrow_table(
                    MESSAGE_COLUMNS, [make_message(number, 1, number, number)]
                ),
                file,
            )
        os.utime(file, (file.stat().st_mtime - age_days * 86_400,) * 2)
        job.catch_up(str(inbox))
    job.catch_up(str(inbox))
    assert collect_column(getattr(job, table).read(), "power_output") == [0, 1, 2]


@pytest.mark.parametrize("job_class", [ContinuousLoad, GapFills, ReportingPeriods])
def test_a_batch_in_order_reads_no_old_day(spark, folder, arrive, tmp_path, job_class):
    stored = (
        [make_df(spark, SERIES_LAYOUT.columns, HISTORY)]
        if job_class is ContinuousLoad
        else []
    )
    job = job_class(spark, folder, *stored)
    arrive(job, *((day, 1, 24 * day, 1.0) for day in range(8)))
    old_files = [
        file
        for day in range(5)
        for file in list_day_partition_files(tmp_path, 24 * day)
    ]
    for file in old_files:
        file.write_text("deliberately unreadable")
    arrive(job, (8, 1, 24 * 8, 2.0))
    assert old_files and list_day_partition_files(tmp_path, 24 * 8)


def test_a_late_row_rewrites_only_the_days_of_the_periods_it_changes(
    spark, folder, arrive, tmp_path
):
    job = ReportingPeriods(spark, folder)
    arrive(job, *((day, 1 + day % 2, 24 * day, None) for day in range(4)))
    later = [list_day_partition_files(tmp_path, 24 * day) for day in (1, 2, 3)]
    arrive(job, (9, 1, 1, None))
    assert (
        all(later)
        and [list_day_partition_files(tmp_path, 24 * day) for day in (1, 2, 3)] == later
    )
    assert collect_sorted_rows(job.periods.read())[0] == (1, hour(0), hour(1))


def with_failure_before_commit(job_class):
    """The job, stopped when a batch's tables are written but the checkpoint does not know it yet."""

    class Stopping(job_class):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise RuntimeError("stopped")

    return Stopping


def generate_sparse_batches(seed: int) -> list[list[tuple]]:
    """Few values over many days, so that late rows and corrections reach far back."""
    chance = random.Random(seed)
    rows = []
    for reading_id in range(400):
        time = hour(chance.randrange(0, 150, 5) + chance.choice([0.5, *[0] * 12]))
        measures = (
            chance.choice([None, None, 1e6, usual])
            for usual in (8.0, 180.0, chance.uniform(1, 8))
        )
        rows.append((reading_id, time, chance.randrange(25), *measures, hour(0)))
    rows += chance.sample(rows, 30)
    rows.sort(
        key=lambda row: (
            hour(chance.uniform(0, 150)) if chance.random() < 0.15 else row[1]
        )
    )
    return [rows[start : start + 150] for start in range(0, len(rows), 150)]


def test_every_job_survives_a_repeat_of_each_batch(spark, tmp_path):
    batches = generate_sparse_batches(seed=9)
    snapshot = write_snapshot(
        tmp_path, turbine_readings=sum(batches, []), stored_readings=HISTORY
    )
    stored = make_df(spark, SERIES_LAYOUT.columns, HISTORY)

    def check(job_class, arguments, table, sql):
        folder = tmp_path / job_class.__name__
        for batch in batches:
            with pytest.raises(StreamingQueryException, match="stopped"):
                send_and_process_batch(
                    with_failure_before_commit(job_class)(
                        spark, str(folder), *arguments
                    ),
                    folder / "inbox",
                    batch,
                )
            job = job_class(spark, str(folder), *arguments)
            job.catch_up(str(folder / "inbox"))
        assert_results_equal(getattr(job, table).read(), run_sql(sql, snapshot))

    cases = [
        (ContinuousLoad, [stored], "series", streams_sql.STREAM_LOAD),
        (GapFills, [], "fills", streams_sql.STREAM_GAP_FILL),
        (ReportingPeriods, [], "periods", streams_sql.STREAM_REPORTING_SESSIONS),
        (DailySummaries, [], "results", streams_sql.STREAM_DAILY_SUMMARY),
        (AnomalyAlerts, [], "results", streams_sql.STREAM_ANOMALY_ALERTS),
        (NewestReadings, [], "readings", streams_sql.STREAM_UPSERT_READINGS),
        (LatestMarks, [stored], "marks", streams_sql.STREAM_LATEST_MARKS),
        (OutlierAlerts, [stored], "alerts", streams_sql.STREAM_OUTLIER_ALERTS),
    ]
    with ThreadPoolExecutor(len(cases)) as pool:
        for outcome in [pool.submit(check, *case) for case in cases]:
            outcome.result()


def test_changes_many_days_apart_in_one_batch_give_the_whole_series(
    spark, folder, tmp_path
):
    chance, rows = random.Random(11), []
    for reading_id in range(2400):
        time = hour(chance.randrange(0, 24 * 14, 7) + chance.choice([0.5, *[0] * 12]))
        measures = (
            chance.choice([None, 1e6, *[usual] * 4])
            for usual in (8.0, 180.0, chance.uniform(1, 8))
        )
        rows.append((reading_id, time, chance.randrange(100), *measures, hour(0)))
    job = ContinuousLoad(spark, folder, make_df(spark, SERIES_LAYOUT.columns, HISTORY))
    for batch in (rows[:1800], rows[1800:2100], rows[2100:]):
        send_and_process_batch(job, tmp_path / "inbox", batch)
    snapshot = write_snapshot(tmp_path, turbine_readings=rows, stored_readings=HISTORY)
    assert_results_equal(job.series.read(), run_sql(streams_sql.STREAM_LOAD, snapshot))


def run_with_failure_before_write(
    job, table: ParquetTable, tmp_path, monkeypatch
) -> str:
    """Run two batches, the second stopping once before it writes `table`. Returns a snapshot of all messages."""
    *earlier, last = generate_sparse_batches(seed=10)
    send_and_process_batch(job, tmp_path / "inbox", sum(earlier, []))
    overwrite = ParquetTable.overwrite

    def overwrite_others(target, *arguments, **settings):
        if target.path == table.path:
            raise RuntimeError("stopped")
        overwrite(target, *arguments, **settings)

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patched.setattr(ParquetTable, "overwrite", overwrite_others)
        send_and_process_batch(job, tmp_path / "inbox", last)
    job.catch_up(str(tmp_path / "inbox"))
    return write_snapshot(
        tmp_path, turbine_readings=sum(earlier, last), stored_readings=HISTORY
    )


def test_the_continuous_load_survives_a_stop_between_its_two_tables(
    spark, folder, tmp_path, monkeypatch
):
    job = ContinuousLoad(spark, folder, make_df(spark, SERIES_LAYOUT.columns, HISTORY))
    snapshot = run_with_failure_before_write(job, job.summaries, tmp_path, monkeypatch)
    assert_results_equal(job.series.read(), run_sql(streams_sql.STREAM_LOAD, snapshot))
    summaries = summarise_days(job.series.read(), TURBINES, "power_output")
    assert_results_equal(job.summaries.read().select(*summaries.columns), summaries)


@pytest.mark.parametrize("table", ["last_known_hours", "coverage.runs"])
def test_gap_fills_survive_a_stop_between_their_tables(
    spark, folder, tmp_path, monkeypatch, table
):
    job = GapFills(spark, folder)
    snapshot = run_with_failure_before_write(
        job, attrgetter(table)(job), tmp_path, monkeypatch
    )
    assert_results_equal(
        job.fills.read(), run_sql(streams_sql.STREAM_GAP_FILL, snapshot)
    )
