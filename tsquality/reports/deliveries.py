"""Audit delivered CSV files, stored as one row per file with its `file_id` and full `content`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsquality.functions.names import as_aliased_columns
from tsquality.functions.time import hour_bitmask, utc_date
from tsquality.operators.groups import Groups
from tsquality.sources.csv_feed import (
    HEADER,
    explode_delivery_lines,
    narrowest_type,
    parse_lines,
    with_fields,
)
from tsquality.workspace import checkpoint_with


def audit_deliveries(deliveries: DataFrame) -> DataFrame:
    """Report each file's data and valid line counts, turbine count, time range and, for duplicates, the original file.

    `whole_days` is true if every turbine-day in the file has lines for all 24 hours.
    """
    lines_df = parse_lines(explode_delivery_lines(deliveries)).selectExpr(
        "file_id",
        "if(reason IS NULL, turbine_id, NULL) AS turbine_id",
        "if(reason IS NULL, ts, NULL) AS ts",
    )
    daily_aggs = {
        "data_lines": "count(*)",
        "usable_lines": "count(ts)",
        "first_ts": "min(ts)",
        "last_ts": "max(ts)",
        "hours": F.bit_count(F.bit_or(hour_bitmask("ts"))),
    }
    file_aggs = {
        "data_lines": "coalesce(sum(data_lines), 0)",
        "usable_lines": "coalesce(sum(usable_lines), 0)",
        "turbines": "count(DISTINCT turbine_id)",
        "first_ts": "min(first_ts)",
        "last_ts": "max(last_ts)",
        "whole_days": "min(hours) <=> 24",
        "copy_of": "min(copy_of)",
    }
    daily_df = lines_df.groupBy(
        "file_id", "turbine_id", utc_date("ts").alias("day")
    ).agg(*as_aliased_columns(daily_aggs))
    all_files_df = daily_df.unionByName(
        _find_duplicate_files(deliveries), allowMissingColumns=True
    )
    return all_files_df.groupBy("file_id").agg(*as_aliased_columns(file_aggs))


def infer_column_types(deliveries: DataFrame) -> DataFrame:
    """Infer the narrowest type per `file_id` and `column_name` from the non-empty fields, counted in `value_count`."""
    column_names = HEADER.split(",")
    field_types_df = (
        with_fields(explode_delivery_lines(deliveries))
        .selectExpr(
            "file_id",
            f"posexplode(if(size(fields) = {len(column_names)}, fields, NULL)) AS (place, field)",
        )
        .where("field != ''")
        .selectExpr(
            "file_id", "place", f"explode(array({narrowest_type('field')})) AS kind"
        )
    )
    all_columns_df = deliveries.selectExpr(
        "file_id", f"explode(sequence(0, {len(column_names) - 1})) AS place"
    )
    inferred_type = """CASE
        WHEN count(kind) = 0 THEN 'empty'
        WHEN every(kind = 'integer') THEN 'integer'
        WHEN every(kind IN ('integer', 'double')) THEN 'double'
        WHEN every(kind = 'timestamp') THEN 'timestamp'
        ELSE 'string' END"""
    return (
        field_types_df.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy("file_id", "place")
        .agg(
            *as_aliased_columns(
                {"inferred_type": inferred_type, "value_count": "count(kind)"}
            )
        )
        .select(
            "file_id",
            F.get(F.lit(column_names), "place").alias("column_name"),
            "inferred_type",
            "value_count",
        )
    )


def _find_duplicate_files(deliveries: DataFrame) -> DataFrame:
    """Return every file with `copy_of`, the lowest `file_id` with identical content, or null for the original.

    Files are compared by SHA-256 hash to avoid shuffling their content.
    """
    hashes_df = deliveries.selectExpr("file_id", "sha2(content, 256) AS digest")
    hashes_df, metrics = checkpoint_with(hashes_df, files="count(*)")
    files_by_hash = Groups.of(
        hashes_df, ["digest"], largest=metrics["files"]
    ).aggregate({"original": "min(file_id)"})
    return files_by_hash.rows.selectExpr(
        "file_id", "nullif(original, file_id) AS copy_of"
    )
