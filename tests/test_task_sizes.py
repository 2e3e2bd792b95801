"""Tests that sort and aggregation tasks process a bounded number of rows regardless of input size."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_results_equal
from tsquality.operators.groups import Groups
from tsquality.operators.outliers import Fence
from tsquality.reports.distributions import turbine_fences
from tsquality.series import MEASURES


@pytest.fixture
def cramped(spark):
    """Return a session configured for 100 rows per task."""
    session = spark.newSession()
    session.conf.set("spark.tsquality.taskRows", "100")
    return session


def test_window_task_size_is_bounded(cramped):
    numbered_groups = Groups.of(
        cramped.range(3000).selectExpr("id div 3 AS key", "id"), ["key"], ["id"]
    ).numbered("number")
    partition_sizes = (
        numbered_groups.rows.groupBy(F.spark_partition_id())
        .agg(F.expr("count_if(number = id % 3)"))
        .collect()
    )
    assert sum(size for _, size in partition_sizes) == 3000
    assert max(size for _, size in partition_sizes) < 200


def test_turbine_fences_partition_count_scales_with_value_count(spark, cramped):
    def compute_fences(session):
        measure_exprs = (f"double(id * id % 37) AS {name}" for name in MEASURES)
        readings_df = session.range(1000).selectExpr(
            "id div 10 AS turbine_id", *measure_exprs
        )
        return turbine_fences(readings_df, dict.fromkeys(MEASURES, Fence(1, 10, 20)))

    assert compute_fences(cramped).rdd.getNumPartitions() >= 30
    assert_results_equal(compute_fences(cramped), compute_fences(spark))
