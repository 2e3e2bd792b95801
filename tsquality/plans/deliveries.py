"""Queries that read and audit the delivered CSV files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tsquality.operators.profile import require_row_counts_match
from tsquality.plans.inputs import create_delivery_folder
from tsquality.reports.deliveries import audit_deliveries, infer_column_types
from tsquality.sources import csv_feed
from tsquality.sources.snapshot import read_table
from tsquality.workspace import run_concurrently, materialize_with, write_table

logger = logging.getLogger(__name__)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivery folder's well-formed lines into a typed DataFrame and log the malformed line count."""
    delivery_dir = create_delivery_folder(read_table(spark, data_dir, "feed_files"))
    parsed_df = csv_feed.parse_lines(
        csv_feed.read_lines(spark, delivery_dir), require_key=False
    )
    lines_df, counts = materialize_with(
        parsed_df.drop("source_file", "line_text"), malformed="count(reason)"
    )
    logger.info("passed over %d malformed lines", counts["malformed"])
    return csv_feed.accepted(lines_df)


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split deliveries into typed and quarantine tables, and return the rejected lines with location and reason."""
    parsed_df = csv_feed.parse_lines(
        csv_feed.explode_delivery_lines(read_table(spark, data_dir, "feed_files"))
    )
    lines_df, counts = materialize_with(
        csv_feed.clear_accepted_text(parsed_df), data_lines="count(*)"
    )
    accepted_df, rejected_df = run_concurrently(
        spark,
        lambda: write_table(csv_feed.accepted(lines_df), "accepted"),
        lambda: write_table(csv_feed.rejected(lines_df), "quarantine"),
    )
    accepted_count, rejected_count = run_concurrently(
        spark, accepted_df.count, rejected_df.count
    )
    require_row_counts_match(
        counts["data_lines"], accepted=accepted_count, rejected=rejected_count
    )
    return rejected_df.select("file_id", "line_no", "reason", "line_text")


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file to identify deliveries that would cause schema drift."""
    return infer_column_types(read_table(spark, data_dir, "feed_files"))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's valid line count, whether it covers full days, and any earlier file it duplicates."""
    return audit_deliveries(read_table(spark, data_dir, "feed_files"))
