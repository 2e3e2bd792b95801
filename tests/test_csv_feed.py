"""Tests for CSV feed ingestion. All file contents are synthetic, and many are intentionally malformed."""

from datetime import datetime

from tests.building import (
    BYTE_ORDER_MARK,
    MALFORMED_LINES,
    make_csv_line,
    make_df,
    hour,
)
from tests.comparing import collect_sorted_rows
from tsquality.reports.deliveries import audit_deliveries, infer_column_types
from tsquality.sources.csv_feed import (
    HEADER,
    accepted,
    explode_delivery_lines,
    parse_lines,
    read_lines,
    rejected,
)
from tsquality.sources.snapshot import read_table


def make_lines_df(spark, *lines: str):
    return make_df(spark, "line_text string", [(line,) for line in lines])


def make_deliveries_df(spark, *contents: str):
    return make_df(spark, "file_id bigint, content string", enumerate(contents))


def test_rejection_reason_is_first_failed_check(spark):
    assert (
        dict(
            collect_sorted_rows(
                rejected(parse_lines(make_lines_df(spark, *MALFORMED_LINES)))
            )
        )
        == MALFORMED_LINES
    )


def test_valid_lines_parse_to_typed_rows_in_utc(spark):
    lines = [
        "2024-03-10 02:30:00,007,-0.50,NaN,",
        "1582-10-10 00:00:00,999999999999999999,1,2,3",
        ",,,,",
    ]
    assert collect_sorted_rows(
        accepted(parse_lines(make_lines_df(spark, *lines), require_key=False))
    ) == [
        (datetime(1582, 10, 10), 999999999999999999, 1, 2, 3),
        (datetime(2024, 3, 10, 2, 30), 7, -0.5, None, None),
        (None, None, None, None, None),
    ]


def test_file_lines_match_archive_except_for_byte_order_marks(spark, odd_dir, tmp_path):
    deliveries_df = read_table(spark, odd_dir, "feed_files")
    (tmp_path / "north").mkdir()
    for name, content in collect_sorted_rows(
        deliveries_df.select("file_name", "content")
    ):
        (tmp_path / "north" / name).write_bytes(content.encode())
    file_lines_df = read_lines(spark, str(tmp_path)).select("line_text")
    archive_lines_df = explode_delivery_lines(deliveries_df).select("line_text")
    assert collect_sorted_rows(file_lines_df.exceptAll(archive_lines_df)) == []
    assert collect_sorted_rows(archive_lines_df.exceptAll(file_lines_df)) == [
        (BYTE_ORDER_MARK + HEADER,)
    ]


def test_only_one_trailing_cr_is_removed(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(f"{HEADER}\r\n\r\na\r\r\nb\rc\n{HEADER}".encode())
    assert collect_sorted_rows(
        read_lines(spark, str(tmp_path)).select("line_text")
    ) == [("a\r",), ("b\rc",)]


def test_line_numbers_are_sequential_in_large_file(spark):
    lines_df = explode_delivery_lines(
        make_deliveries_df(spark, "\n".join([HEADER, "", *map(str, range(3, 200_001))]))
    )
    assert collect_sorted_rows(lines_df) == [
        (0, line_number, str(line_number)) for line_number in range(3, 200_001)
    ]


def test_types_are_inferred_per_file(spark):
    first_content = f"{make_csv_line(1, 0, 2)}\n{make_csv_line(1, 1, 'NaN')}\ntoo,short"
    types_df = infer_column_types(
        make_deliveries_df(spark, first_content, "2024-02-30 00:00:00,T1,8.5,,2")
    )
    inferred = {
        (file_id, column): (data_type, count)
        for file_id, column, data_type, count in collect_sorted_rows(types_df)
    }
    assert [inferred[0, name][0] for name in HEADER.split(",")] == [
        "timestamp",
        "integer",
        "integer",
        "integer",
        "double",
    ]
    assert [inferred[1, name][0] for name in HEADER.split(",")] == [
        "string",
        "string",
        "double",
        "empty",
        "integer",
    ]
    assert (inferred[0, "timestamp"][1], inferred[1, "wind_direction"][1]) == (2, 0)


def test_audit_detects_complete_days_and_duplicate_files(session):
    full_day_csv = "\n".join(
        make_csv_line(1, hour_offset, 1) for hour_offset in range(24)
    )
    audit_df = audit_deliveries(
        make_deliveries_df(
            session,
            full_day_csv,
            f"{full_day_csv}\n{make_csv_line(2, 3, 1)}\nbroken",
            full_day_csv,
            "",
        )
    )
    assert collect_sorted_rows(audit_df) == [
        (0, 24, 24, 1, hour(0), hour(23), True, None),
        (1, 26, 25, 2, hour(0), hour(23), False, None),
        (2, 24, 24, 1, hour(0), hour(23), True, 0),
        (3, 0, 0, 0, None, None, False, None),
    ]
