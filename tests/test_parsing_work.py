"""Tests for parsing each delivered line once in compiled code, using synthetic valid and malformed lines."""

from tests.building import make_csv_line, make_df, hour
from tests.comparing import collect_sorted_rows
from tsquality.sources.csv_feed import (
    HEADER,
    accepted,
    explode_delivery_lines,
    parse_lines,
    read_text,
    extract_valid_lines,
)


def test_extract_valid_lines_matches_lines_accepted_by_parser(spark):
    valid_lines = [
        make_csv_line(1, 0, 2),
        ",,,,",
        "2024-02-29 23:59:59,,NaN,-1.5,",
        make_csv_line(1, 0, 2),
    ]
    invalid_timestamps = [
        "2023-02-29 00:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 00:00:60",
        "0000-01-01 00:00:00",
    ]
    invalid_lines = [
        HEADER,
        "",
        ",,,",
        ",,,,,",
        " ,,,,",
        ",,,,\r\r",
        ",,,,\r,,,,",
        ",,,,\N{LINE SEPARATOR}",
        ",T1,,,",
    ]
    invalid_lines += [",1,1e3,,", *(f"{ts},1,8,180,2" for ts in invalid_timestamps)]
    contents = [
        "\n".join(invalid_lines + valid_lines),
        "\r\n".join(valid_lines + invalid_lines),
        "\n".join(invalid_lines),
        "",
    ]
    deliveries_df = make_df(
        spark, "file_id bigint, content string", enumerate(contents)
    )
    assert dict(extract_valid_lines(deliveries_df).collect()) == {
        0: valid_lines,
        1: valid_lines,
    }
    parsed_df = parse_lines(
        explode_delivery_lines(deliveries_df), require_key=False
    ).where("reason IS NULL")
    assert collect_sorted_rows(parsed_df.select("file_id", "line_text")) == sorted(
        (file_id, line) for file_id in (0, 1) for line in valid_lines
    )
