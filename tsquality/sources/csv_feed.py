"""Read, parse and validate the CSV files delivered by sites.

Lines end with LF or CRLF. Empty lines and headers may appear anywhere and are skipped. Fields are
split on commas, without quoting or trimming. Spark's CSV source is more permissive than this format
(padded numbers, exponents, other date formats) and silently drops blank lines, so files are
read as text and validated against the declared schema.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tsquality.series import MEASURES
from tsquality.sources.inbox import create_stream_reader
from tsquality.workspace import resolve_hadoop_path

HEADER = "timestamp,turbine_id,wind_speed,wind_direction,power_output"

# The declared schema: the column name and data type of each field, in header order.
FEED_SCHEMA = {
    "ts": "timestamp",
    "turbine_id": "bigint",
    **dict.fromkeys(MEASURES, "double"),
}

# The regex that a field of each type must match, and the reject reason for a line that fails it.
_INTEGER = r"-?\d{1,18}"
TYPE_PATTERNS = {
    "timestamp": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "bigint": r"\d{1,18}",
    "double": rf"{_INTEGER}(?:\.\d+)?|NaN",
}
REJECT_REASONS = {
    "timestamp": "bad_timestamp",
    "bigint": "bad_turbine",
    "double": "bad_measure",
}
_LINE_PATTERN = ",".join(
    f"(?:{TYPE_PATTERNS[dtype]})?" for dtype in FEED_SCHEMA.values()
)

_LARGE_FILE_BYTES = 1_000_000


def read_text(
    spark: SparkSession,
    folder: str | list[str],
    streaming: bool = False,
    **options: str,
) -> DataFrame:
    """Recursively read every line of the files in `folder` as `source_file`, `split_start` and `line_text`.

    A leading byte order mark (BOM) is treated as part of the file's encoding and is not returned as text.
    """
    reader = create_stream_reader(spark) if streaming else spark.read
    lines = reader.options(lineSep="\n", recursiveFileLookup="true", **options).text(
        folder
    )
    return lines.selectExpr(
        "_metadata.file_path AS source_file",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def read_files(spark: SparkSession, source_files: Sequence[str]) -> DataFrame:
    """Run `read_text` on a subset of the paths from `list_files`, without listing or opening any other file."""
    if not source_files:
        return spark.sql(
            "SELECT '' AS source_file, 0L AS split_start, '' AS line_text WHERE false"
        )
    return read_text(
        spark,
        [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(path)) for path in source_files],
    )


def read_lines(
    spark: SparkSession, folder: str, streaming: bool = False, **options: str
) -> DataFrame:
    """Return only the data lines from `read_text`, as `source_file` and `line_text`."""
    return data_lines(read_text(spark, folder, streaming, **options))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files `read_text` would read, without opening them: `source_file`, `file_bytes` and `modified_at`."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return files.select("_metadata.file_path", "length", "modificationTime").toDF(
        "source_file", "file_bytes", "modified_at"
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines and headers, and strip the trailing CR from `line_text`."""
    skipped_lines = ["", "\r", HEADER, HEADER + "\r"]
    return strip_trailing_cr(
        lines.where(~F.col("line_text").isin(skipped_lines)).drop("split_start")
    )


def strip_trailing_cr(lines: DataFrame) -> DataFrame:
    """Strip one trailing CR from `line_text`, if present."""
    stripped = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    return lines.withColumn("line_text", F.expr(stripped))


def explode_delivery_lines(deliveries: DataFrame) -> DataFrame:
    """Explode files stored as table rows into data lines: `file_id`, 1-based `line_no` and `line_text`.

    Lines from large files are repartitioned across tasks before parsing.
    """
    is_large = F.octet_length("content") > _LARGE_FILE_BYTES
    explode_exprs = [
        "file_id",
        r"posexplode(split(content, '\n')) AS (place, line_text)",
    ]
    small_file_lines = _spread(deliveries.where(~is_large)).selectExpr(*explode_exprs)
    large_file_lines = (
        deliveries.where(is_large)
        .selectExpr(*explode_exprs)
        .repartition("file_id", F.expr("place div 1000"))
    )
    return data_lines(
        small_file_lines.union(large_file_lines).selectExpr(
            "file_id", "place + 1L AS line_no", "line_text"
        )
    )


def extract_valid_lines(deliveries: DataFrame) -> DataFrame:
    """Return the `lines` that `parse_lines` accepts with `require_key=False`, in order, per `file_id` that has any.

    Lines are extracted within each file's row, which avoids casting them to typed columns and regrouping them.
    """
    matching_lines = rf"regexp_extract_all(content, r'(?md)^({_LINE_PATTERN})\r?$', 1)"
    ts_field = "substring_index(line, ',', 1)"
    is_ts_empty_or_valid = (
        f"startswith(line, ',') OR try_cast({ts_field} AS timestamp_ntz) IS NOT NULL"
    )
    # Wrap the extraction in a generator so that the filter below does not evaluate it again.
    lines_expr = f"explode(array(filter({matching_lines}, line -> {is_ts_empty_or_valid}))) AS lines"
    return (
        _spread(deliveries).selectExpr("file_id", lines_expr).where("size(lines) > 0")
    )


def unpack_deliveries(deliveries: DataFrame, folder: str) -> None:
    """Append files stored as table rows to a delivery folder.

    Because headers may appear anywhere, each task concatenates its deliveries into one
    large CSV file instead of writing thousands of small files.
    """
    _delivery_texts(deliveries).drop("file_id").write.mode("append").text(folder)


def unpack_by_id(deliveries: DataFrame, folder: str) -> Column:
    """Write one file per delivery under a new folder. Return a column that extracts `file_id` from `source_file`.

    Spark's writer can only name partition directories, commits them one by one, and on a mounted filesystem may
    spawn a process to set each one's permissions. For `file:` paths, tasks therefore write the files directly.
    """
    texts = _delivery_texts(deliveries)
    fs, path = resolve_hadoop_path(deliveries.sparkSession, folder)
    uri = fs.makeQualified(path).toUri()
    if uri.getScheme() == "file":
        _write_to_shared_dir(texts, uri.getPath())
    else:
        texts.write.partitionBy("file_id").text(folder)
    return (
        F.regexp_extract("source_file", r"/file_id=(-?\d+)(?:\.csv|/[^/]*)$", 1)
        .cast("bigint")
        .alias("file_id")
    )


def _write_to_shared_dir(texts: DataFrame, directory: str) -> None:
    """Write each text to a file in a new directory shared by all executors. Task retries are idempotent."""

    def write_partition(rows: Iterable[Row]) -> None:
        for file_id, text in rows:
            # Open without truncating, so the file stays intact if a second task attempt is killed mid-write.
            with open(
                os.open(
                    f"{directory}/file_id={file_id}.csv",
                    os.O_WRONLY | os.O_CREAT,
                    0o666,
                ),
                "wb",
            ) as file:
                file.write(text + b"\n")

    os.makedirs(directory)
    texts.selectExpr("file_id", "binary(text)").foreachPartition(write_partition)


def parse_lines(lines: DataFrame, require_key: bool = True) -> DataFrame:
    """Add the typed `FEED_SCHEMA` columns and a reject `reason`, which is null for accepted lines.

    The reason is the first failed check: 'field_count', 'bad_timestamp', 'bad_turbine', 'bad_measure'
    or, with `require_key`, 'missing_key'. Empty fields and NaN become null. A single regex validates
    the whole line; only lines that miss this fast path are validated field by field.
    """
    fields = {name: f"fields[{index}]" for index, name in enumerate(FEED_SCHEMA)}
    cast_exprs = [
        f"if(_spelled, {_cast(fields[name], dtype)}, NULL) AS {name}"
        for name, dtype in FEED_SCHEMA.items()
    ]
    reason_clauses = [
        "WHEN ts IS NOT NULL AND turbine_id IS NOT NULL THEN NULL",
        f"WHEN size(fields) != {len(fields)} THEN 'field_count'",
        *(
            f"WHEN {fields[name]} != '' AND NOT {_is_valid(fields[name], dtype)} THEN '{REJECT_REASONS[dtype]}'"
            for name, dtype in FEED_SCHEMA.items()
        ),
        "ELSE 'missing_key'" if require_key else "ELSE NULL",
    ]
    checked = with_fields(lines).selectExpr(
        "*", f"{_matches('line_text', _LINE_PATTERN)} AS _spelled"
    )
    # Wrap the casts in a generator so that they run once, rather than again in every downstream filter.
    return checked.selectExpr(
        "*", f"inline(array(struct({', '.join(cast_exprs)})))"
    ).selectExpr(
        *lines.columns,
        *(
            f"nanvl({name}, NULL) AS {name}" if dtype == "double" else name
            for name, dtype in FEED_SCHEMA.items()
        ),
        f"CASE {' '.join(reason_clauses)} END AS reason",
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the typed columns of the lines accepted by `parse_lines`."""
    return parsed.where("reason IS NULL").select(*FEED_SCHEMA)


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the lines rejected by `parse_lines`, with their source location and reject reason."""
    return parsed.where("reason IS NOT NULL").drop(*FEED_SCHEMA)


def clear_accepted_text(parsed: DataFrame) -> DataFrame:
    """Null out the raw text and source file of accepted lines before storage; only rejected lines need them."""
    raw_cols = {"source_file", "line_text"}.intersection(parsed.columns)
    return parsed.withColumns(
        {name: F.expr(f"if(reason IS NULL, NULL, {name})") for name in raw_cols}
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Add a `fields` array by splitting each line on commas."""
    return lines.selectExpr("*", "split(line_text, ',') AS fields")


def narrowest_type(field: str) -> str:
    """Return SQL that infers a non-empty field's type: the first match of 'integer', 'double', 'timestamp', 'string'."""
    return f"""CASE
        WHEN {_matches(field, _INTEGER)} THEN 'integer'
        WHEN {_matches(field, TYPE_PATTERNS["double"])} THEN 'double'
        WHEN {_is_valid(field, "timestamp")} THEN 'timestamp'
        ELSE 'string' END"""


def _matches(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def _cast(field: str, dtype: str) -> str:
    """Return SQL that casts a well-formed field to `dtype`. Empty fields and invalid timestamps become null."""
    if dtype != "timestamp":
        return f"try_cast(nullif({field}, '') AS {dtype})"
    return f"timestamp_seconds(bigint({_cast(field, 'timestamp_ntz')} - TIMESTAMP_NTZ '1970-01-01'))"


def _is_valid(field: str, dtype: str) -> str:
    return f"({_matches(field, TYPE_PATTERNS[dtype])} AND {_cast(field, dtype)} IS NOT NULL)"


def _delivery_texts(deliveries: DataFrame) -> DataFrame:
    return _spread(deliveries).select(
        "file_id", F.concat(F.lit(HEADER + "\n"), "content").alias("text")
    )


def _spread(deliveries: DataFrame) -> DataFrame:
    """Repartition up to the default parallelism: highly compressed text yields too few tasks for downstream work."""
    parallelism = deliveries.sparkSession.sparkContext.defaultParallelism
    return (
        deliveries.repartition(parallelism, "file_id")
        if deliveries.rdd.getNumPartitions() < parallelism
        else deliveries
    )
