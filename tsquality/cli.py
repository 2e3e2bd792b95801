"""Command-line interface. Reports are printed to stdout as JSON; failures are logged and exit with status 1."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tsquality.config import Config
from tsquality.jobs import maintenance
from tsquality.jobs.load import clean_new
from tsquality.operators.anomalies import AnomalyRule
from tsquality.operators.cleaning import clean_series
from tsquality.plans.catalog import all_queries
from tsquality.reports.overview import build_overview_reports, publish_reports
from tsquality.series import TURBINES, SeriesSpec
from tsquality.session import create_session
from tsquality.sources.messages import (
    quarantine_messages,
    read_messages,
    prepare_series_readings,
)
from tsquality.sources.series_files import FILE_FORMATS, read_series
from tsquality.streaming.continuous import ContinuousLoad, GapFills, ReportingPeriods
from tsquality.streaming.daily import AnomalyAlerts, DailySummaries
from tsquality.streaming.landing import (
    FileIngest,
    LatestMarks,
    NewestReadings,
    OutlierAlerts,
)
from tsquality.workspace import scratch_space

logger = logging.getLogger("tsquality")

Report = dict[str, Any]

SHOWN_ROWS = 20

STREAMS = {
    "file-ingest": FileIngest,
    "newest-readings": NewestReadings,
    "daily-summaries": DailySummaries,
    "anomaly-alerts": AnomalyAlerts,
    "gap-fills": GapFills,
    "reporting-periods": ReportingPeriods,
}
STREAMS_FROM_STORED_SERIES = {
    "load": ContinuousLoad,
    "latest-marks": LatestMarks,
    "outlier-alerts": OutlierAlerts,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    if arguments.command == "queries":
        _list_queries()
        return 0
    try:
        arguments.config = (
            Config.read(arguments.config_file) if arguments.config_file else None
        )
        spark = create_session(
            f"tsquality {arguments.command}",
            arguments.config.spark if arguments.config else None,
        )
        with scratch_space(spark):
            report = arguments.run(spark, arguments)
    except Exception:
        logger.exception("%s failed", arguments.command)
        return 1
    if report is not None:
        print(json.dumps(report))
    return 0


def _create_tables(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Create the series and summary tables if they do not exist."""
    arguments.config.store(spark).create()


def _load(spark: SparkSession, arguments: argparse.Namespace) -> Report:
    """Load the new CSV readings: clean, summarise, flag and store them."""
    report = arguments.config.load(spark).run().report
    return {"status": report.status, **asdict(report)}


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> Report:
    """Read the raw CSV readings that are newer than the stored ones."""
    batch = arguments.config.load(spark).ingest(require_key=False)
    _write_or_show(batch.rows, arguments.output)
    return {"new_lines": batch.new_lines, "rejected_lines": batch.rejected_lines}


def _clean(spark: SparkSession, arguments: argparse.Namespace) -> Report:
    """Read and clean the new CSV readings without changing the tables."""
    cleaned_df, report = clean_new(
        arguments.config.load(spark).ingest(), arguments.config.cleaning
    )
    _write_or_show(cleaned_df, arguments.output)
    return {
        "new_lines": report.new_lines,
        "rejected_lines": report.rejected_lines,
        "null_cells": report.null_cells,
    }


def _clean_files(spark: SparkSession, arguments: argparse.Namespace) -> Report:
    """Clean any keyed series from CSV or Parquet files, and flag anomalies in its first value column."""
    step = timedelta(minutes=arguments.step_minutes)
    spec = SeriesSpec(
        tuple(arguments.keys), arguments.time, tuple(arguments.values), step
    )
    cleaned = clean_series(
        read_series(spark, arguments.path, spec, arguments.format, arguments.schema),
        spec,
    )
    _write_or_show(
        cleaned.flag(cleaned.with_origins(), AnomalyRule(spec.values[0])),
        arguments.output,
        spec.identity,
    )
    return {"null_cells": cleaned.null_cells()}


def _merge_corrections(spark: SparkSession, arguments: argparse.Namespace) -> Report:
    """Merge late and corrected messages into the series, and refresh the affected daily summaries."""
    messages_df = read_messages(spark, arguments.messages)
    quarantine_messages(messages_df, f"{arguments.config.quarantine}/messages")
    changes_df, summaries_df = maintenance.apply_corrections(
        arguments.config.store(spark), prepare_series_readings(messages_df)
    )
    return {
        "changed_rows": changes_df.count(),
        "refreshed_summaries": summaries_df.count(),
    }


def _repair_gaps(spark: SparkSession, arguments: argparse.Namespace) -> Report:
    """Insert rows for the missing hours between stored rows."""
    return {
        "created_rows": maintenance.repair_gaps(
            arguments.config.store(spark).series
        ).count()
    }


def _reclean(spark: SparkSession, arguments: argparse.Namespace) -> Report:
    """Rerun cleaning on the full stored series and overwrite the series and summary tables."""
    rebuilt_df = maintenance.reclean_history(
        arguments.config.store(spark), arguments.config.cleaning.anomalies
    )
    return {"series_rows": rebuilt_df.count()}


def _backfill_flags(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Backfill every stored row's anomaly flag from the stored summaries."""
    store = arguments.config.store(spark)
    maintenance.backfill_flags(
        store.series, store.summaries.read(), arguments.config.cleaning.anomalies
    )


def _report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Build human-readable summary and anomaly reports from the stored series, ordered by turbine and time."""
    reports = build_overview_reports(
        arguments.config.store(spark).series.read(), arguments.config.cleaning.anomalies
    )
    if arguments.output:
        publish_reports(reports, arguments.output)
    for report in reports.values():
        _show(report.rows, report.order, arguments.rows)


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a streaming job that updates its tables as files arrive in the input directory."""
    if arguments.job in STREAMS:
        job = STREAMS[arguments.job](spark, arguments.folder)
    elif arguments.config:
        stored_df = arguments.config.store(spark).series.read()
        job = STREAMS_FROM_STORED_SERIES[arguments.job](
            spark, arguments.folder, stored_df
        )
    else:
        raise ValueError(
            f"the job {arguments.job} starts from the stored series, so it needs --config"
        )
    job.start(job.read_inbox(arguments.inbox), arguments.interval).awaitTermination()


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a predefined query on a snapshot of the tables."""
    _write_or_show(
        all_queries()[arguments.name](spark, arguments.snapshot), arguments.output
    )


def _list_queries() -> None:
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _write_or_show(
    rows: DataFrame, output: str | None, order: Sequence[str] = tuple(TURBINES.identity)
) -> None:
    if output:
        rows.write.parquet(output)
    else:
        _show(rows, order)


def _show(rows: DataFrame, order: Sequence[str], count: int = SHOWN_ROWS) -> None:
    """Print the first `count` rows, sorted by any `order` columns present and then by the remaining columns."""
    sort_columns = [name for name in order if name in rows.columns]
    rows.orderBy(*dict.fromkeys([*sort_columns, *rows.columns])).show(
        count, truncate=False
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tsquality", description="Load, clean and monitor wind turbine readings."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., Report | None], needs_config: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--config",
            dest="config_file",
            required=needs_config,
            help="a TOML file of settings",
        )
        subparser.set_defaults(run=handler)
        return subparser

    output_kwargs = {
        "help": "a new folder for the rows as Parquet; without it the first rows are printed"
    }
    add_command("create-tables", _create_tables)
    add_command("load", _load)
    add_command("ingest", _ingest).add_argument("--output", **output_kwargs)
    add_command("clean", _clean).add_argument("--output", **output_kwargs)
    add_command("merge-corrections", _merge_corrections).add_argument(
        "messages", help="Parquet files of typed messages"
    )
    add_command("repair-gaps", _repair_gaps)
    add_command("reclean", _reclean)
    add_command("backfill-flags", _backfill_flags)

    report_parser = add_command("report", _report)
    report_parser.add_argument(
        "--output", help="a folder for the new CSV reports 'daily' and 'hourly'"
    )
    report_parser.add_argument(
        "--rows", type=int, default=SHOWN_ROWS, help="how many lines of each to print"
    )

    files_parser = add_command("clean-files", _clean_files, needs_config=False)
    files_parser.add_argument("path", help="a file or a folder")
    files_parser.add_argument(
        "--keys", nargs="+", required=True, help="the columns that identify a series"
    )
    files_parser.add_argument("--time", required=True, help="the time column")
    files_parser.add_argument(
        "--values", nargs="+", required=True, help="the columns to clean"
    )
    files_parser.add_argument(
        "--step-minutes",
        type=float,
        default=60,
        help="the time from one reading to the next",
    )
    files_parser.add_argument("--format", choices=FILE_FORMATS, default="csv")
    files_parser.add_argument(
        "--schema",
        help="all columns with their SQL types; without it they are inferred",
    )
    files_parser.add_argument("--output", **output_kwargs)

    stream_parser = add_command("stream", _stream, needs_config=False)
    stream_parser.add_argument("job", choices=[*STREAMS, *STREAMS_FROM_STORED_SERIES])
    stream_parser.add_argument(
        "inbox",
        help="the folder to watch: CSV files for file-ingest, else Parquet files of messages",
    )
    stream_parser.add_argument(
        "folder", help="the folder for the job's tables and its checkpoint"
    )
    stream_parser.add_argument(
        "--interval",
        help="such as '5 minutes'; without it the job stops when it has caught up",
    )

    query_parser = add_command("query", _query, needs_config=False)
    query_parser.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of those that 'queries' lists",
    )
    query_parser.add_argument(
        "snapshot", help="the folder that holds each input table as <name>.parquet"
    )
    query_parser.add_argument("--output", **output_kwargs)
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser
