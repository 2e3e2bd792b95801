"""Tests for reading non-turbine time series from CSV and Parquet files."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import collect_sorted_rows
from tsquality import SeriesSpec
from tsquality.sources.series_files import read_series

GAUGE_SPEC = SeriesSpec(keys=("gauge",), time="read_at", values=("level",))
NOON = datetime(2024, 3, 1, 12, 0, 0, 1)


@pytest.mark.parametrize(
    ("spelled", "schema", "expected"),
    [
        (NOON, None, NOON),
        (NOON, "level double, note string, read_at timestamp, gauge string", NOON),
        ("2024-03-01T14:00:00.000001+02:00", None, NOON),
        ("2024-03-01", None, datetime(2024, 3, 1)),
    ],
)
def test_csv_resolves_columns_by_name_and_parses_timestamps_as_utc(
    spark, tmp_path, spelled, schema, expected
):
    (tmp_path / "a.csv").write_text(
        f"level,note,read_at,gauge\n1.5,fine,{spelled},north"
    )
    assert collect_sorted_rows(
        read_series(spark, str(tmp_path), GAUGE_SPEC, schema=schema)
    ) == [("north", expected, 1.5)]


def test_timezone_naive_parquet_timestamps_are_read_as_utc(spark, tmp_path):
    pq.write_table(
        pa.table({"gauge": [1], "read_at": [NOON], "level": [1.5]}),
        tmp_path / "a.parquet",
    )
    assert collect_sorted_rows(
        read_series(spark, str(tmp_path), GAUGE_SPEC, "parquet")
    ) == [(1, NOON, 1.5)]


def test_raises_on_malformed_timestamps(spark, tmp_path):
    (tmp_path / "a.csv").write_text("gauge,read_at,level\n1,around noon,1.5")
    with pytest.raises(ValueError, match="must hold times"):
        read_series(spark, str(tmp_path), GAUGE_SPEC)
    with pytest.raises(Exception, match="MALFORMED"):
        collect_sorted_rows(
            read_series(
                spark,
                str(tmp_path),
                GAUGE_SPEC,
                schema="gauge int, read_at timestamp, level double",
            )
        )
