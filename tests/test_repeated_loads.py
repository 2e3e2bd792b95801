"""Tests for repeated loads from the same directory, using synthetic deliveries."""

from pathlib import Path

from tests.building import make_csv_line, hour, write_snapshot
from tests.comparing import assert_results_equal, run_sql
from tsquality.plans import loads, loads_sql
from tsquality.workspace import get_shared_folder


def check_query_and_count_files(
    query, reference_sql: str, spark, base_dir: Path
) -> int:
    """Check the query against its reference SQL on 60 single-line deliveries and count the part files it writes."""
    deliveries = [(i, f"{i}.csv", hour(1), make_csv_line(i, 0, 2)) for i in range(60)]
    snapshot_dir = write_snapshot(base_dir, feed_files=deliveries)
    shared_dir = Path(get_shared_folder(spark))
    existing_files = set(shared_dir.glob("deliveries_*/part-*"))
    assert_results_equal(
        query(spark, snapshot_dir), run_sql(reference_sql, snapshot_dir)
    )
    return len(set(shared_dir.glob("deliveries_*/part-*")) - existing_files)


def test_scheduled_loads_file_count_is_bounded_by_parallelism(spark, tmp_path):
    file_count = check_query_and_count_files(
        loads.scheduled_loads, loads_sql.SCHEDULED_LOADS, spark, tmp_path
    )
    assert 0 < file_count <= spark.sparkContext.defaultParallelism


def test_load_reruns_file_count_is_bounded_by_parallelism(spark, tmp_path):
    file_count = check_query_and_count_files(
        loads.load_reruns, loads_sql.LOAD_RERUNS, spark, tmp_path
    )
    assert 0 < file_count <= spark.sparkContext.defaultParallelism
