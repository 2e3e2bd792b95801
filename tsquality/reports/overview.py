"""Human-readable reports on the stored series: daily summaries and hourly anomaly flags, by turbine and time."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from tsquality.operators.anomalies import AnomalyRule, flag_daily_anomalies
from tsquality.operators.columns import nullify_non_finite
from tsquality.operators.summary import summarise_days
from tsquality.series import TURBINES
from tsquality.sources.layouts import SERIES_LAYOUT, SUMMARIES_LAYOUT
from tsquality.sources.report_files import write_report


class Report(NamedTuple):
    """A report's `rows` and the columns to sort them by."""

    rows: DataFrame
    order: tuple[str, ...]


def build_overview_reports(
    series: DataFrame, rule: AnomalyRule = AnomalyRule()
) -> dict[str, Report]:
    """Build the 'daily' and 'hourly' reports for a stored series. Recomputed anomaly flags replace the stored ones."""
    flagged = flag_daily_anomalies(
        nullify_non_finite(series, [rule.target]), TURBINES, rule
    )
    return {
        "daily": Report(
            summarise_days(series, TURBINES, rule.target), SUMMARIES_LAYOUT.key
        ),
        "hourly": Report(SERIES_LAYOUT.conform(flagged), SERIES_LAYOUT.key),
    }


def publish_reports(reports: dict[str, Report], folder: str) -> None:
    """Write each report to a new subfolder of `folder`, named after the report."""
    for name, report in reports.items():
        write_report(report.rows, report.order, f"{folder}/{name}")
