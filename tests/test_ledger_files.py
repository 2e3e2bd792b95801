"""Tests for a ledger over many small files, using synthetic deliveries."""

from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tsquality.sources.csv_feed import list_files, read_lines, unpack_by_id


def test_unpack_preserves_file_ids_without_subdirectories(spark, tmp_path):
    inbox_dir = tmp_path / "the inbox"
    deliveries_df = make_df(
        spark, "file_id bigint, content string", [(-1, "8°\r\nb"), (2, ""), (30, "c\n")]
    )
    file_id_col = unpack_by_id(deliveries_df, str(inbox_dir))
    assert [entry.is_file() for entry in inbox_dir.iterdir()] == [True] * 3
    assert collect_sorted_rows(
        list_files(spark, str(inbox_dir)).select(file_id_col)
    ) == [(-1,), (2,), (30,)]
    assert collect_sorted_rows(
        read_lines(spark, str(inbox_dir)).select(file_id_col, "line_text")
    ) == [(-1, "8°"), (-1, "b"), (30, "c")]
