"""Tests for name collisions between series columns and internal or output columns."""

import pytest

from tests.building import make_df, hour
from tests.comparing import assert_rows_equal
from tsquality import AnomalyRule, SeriesSpec, clean_series
from tsquality.operators.grid import align_to_grid

SPEC = SeriesSpec(
    ("input_rows",),
    "stat_date",
    ("level", "level_before", "step_count", "observed", "day_mean"),
)
COLUMNS = {
    "input_rows": "bigint",
    "stat_date": "timestamp",
    **dict.fromkeys(SPEC.values, "double"),
}
COMPLETE_ROWS = [
    (
        1,
        hour(hour_offset),
        *(100.0 * column_index + hour_offset for column_index in range(5)),
    )
    for hour_offset in range(6)
]


def test_internal_columns_do_not_overwrite_series_columns(session):
    cleaned = clean_series(
        make_df(session, COLUMNS, COMPLETE_ROWS[:2] + COMPLETE_ROWS[3:]), SPEC
    )
    flagged_df = cleaned.flag(cleaned.rows, AnomalyRule("observed", factor=1))
    assert flagged_df.columns == [*SPEC.columns, "is_anomaly"]
    assert_rows_equal(
        flagged_df, [(*row, row is COMPLETE_ROWS[-1]) for row in COMPLETE_ROWS]
    )
    assert cleaned.null_cells() == {
        "input": 0,
        "gridded": 5,
        "outliers_removed": 5,
        "filled": 0,
    }


def test_output_column_name_collision_is_rejected(spark):
    with pytest.raises(ValueError, match="observed"):
        align_to_grid(make_df(spark, COLUMNS, COMPLETE_ROWS), SPEC)
