"""Tests that skew-aware group operations and size-checked joins match plain windows and joins with bounded task sizes."""

import random

import pytest
from pyspark.sql import functions as F

from tests.building import make_df
from tests.comparing import assert_rows_equal, assert_results_equal, collect_sorted_rows
from tsquality.operators.groups import Groups
from tsquality.operators.joins import Lookup
from tsquality.operators.skew import find_hot_groups


def make_skewed_rows() -> list[tuple]:
    """Build rows with two hot keys: key 1 has a run of nulls spanning several slices, and key 2 has only nulls."""
    rng = random.Random(1)
    rows = [
        (
            1,
            position,
            None if 40 < position < 200 or position % 7 == 0 else rng.randrange(99),
        )
        for position in range(300)
    ]
    rows += [(2, position, None) for position in range(120)]
    return rows + [
        (key, position, rng.choice([None, key]))
        for key in range(3, 40)
        for position in range(key % 5)
    ]


@pytest.fixture
def rows(session):
    return make_df(
        session,
        "key int, place int, value int",
        random.Random(2).sample(make_skewed_rows(), len(make_skewed_rows())),
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_group_operations_match_python_reference(rows, backwards):
    groups = Groups.of(rows, ["key"], ["place"])
    result = (
        (groups.reversed() if backwards else groups)
        .numbered("number")
        .sum_before({"total": "value"})
        .max_before({"peak": "value"})
        .neighbours("value")
        .aggregate({"size": "count(*)"})
    )
    expected = []
    for row in make_skewed_rows():
        group = sorted(
            (other for other in make_skewed_rows() if other[0] == row[0]),
            reverse=backwards,
        )
        row_index = group.index(row)
        preceding = [value for *_, value in group[:row_index] if value is not None]
        following = [value for *_, value in group[row_index + 1 :] if value is not None]
        neighbours = (
            preceding[-1] if preceding else None,
            following[0] if following else None,
        )
        expected.append(
            (
                *row,
                row_index,
                sum(preceding),
                max(preceding, default=None),
                *neighbours,
                len(group),
            )
        )
    assert_rows_equal(result.rows, expected)


def test_hot_group_is_split_into_bounded_slices(strained):
    df = strained.range(30_000).selectExpr("if(id % 3 = 0, -1, id % 500) AS key", "id")
    numbered = Groups.of(df, ["key"], ["id"]).numbered("number")
    slice_sizes = [
        size for _, size in collect_sorted_rows(numbered.hot.groupBy("_slice").count())
    ]
    assert sum(slice_sizes) == 10_000
    assert max(slice_sizes) < 30_000 / 16
    assert numbered.rows.where("key = -1 AND number != id / 3").isEmpty()


def test_hot_group_filtered_to_few_rows_is_not_split(strained):
    groups = Groups.of(
        strained.range(1000).selectExpr("0 AS key", "id"), ["key"], ["id"]
    )
    assert groups.where("id % 2 = 0").recount().slices > 1
    filtered_groups = groups.where("id % 400 = 0").recount()
    assert filtered_groups.slices == 1
    assert collect_sorted_rows(filtered_groups.neighbours("id").rows) == [
        (0, 0, None, 400),
        (0, 400, 0, 800),
        (0, 800, 400, None),
    ]


def test_only_groups_above_skew_threshold_are_hot(spark, strained):
    key_expr = (
        "CASE WHEN id < 300 THEN NULL WHEN id < 600 THEN 7 ELSE id % 5 END AS key"
    )
    df = strained.range(1000).selectExpr(key_expr)
    assert collect_sorted_rows(
        df.where(find_hot_groups(df, ["key"]).condition).distinct()
    ) == [(7,), (None,)]
    assert (
        find_hot_groups(strained.range(1000).selectExpr("id % 10 AS key"), ["key"])
        is None
    )
    assert find_hot_groups(spark.range(1000).selectExpr(key_expr), ["key"]) is None


def test_known_max_group_size_skips_count(spark):
    unreadable_df = spark.range(1).select(
        F.raise_error("must not be read").alias("key")
    )
    assert find_hot_groups(unreadable_df, ["key"], largest=24) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(session, rows, how):
    rows = rows.withColumn("key", F.expr("nullif(key, 2)"))
    lookup_df = make_df(
        session,
        "key int, label string",
        [(key, f"key {key}") for key in range(1, 60, 2)],
    )
    assert_results_equal(
        Lookup.of(lookup_df, ["key"]).join(rows, how),
        rows.join(lookup_df, ["key"], how),
    )


def test_lookup_is_broadcast_only_within_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1kb")

    def get_physical_plan(num_lookup_rows: int) -> str:
        joined_df = Lookup.of(session.range(num_lookup_rows), ["id"]).join(
            session.range(10_000), "left"
        )
        return joined_df._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in get_physical_plan(128)
    assert "Broadcast" not in get_physical_plan(129)


def test_lookup_join_keys_are_cast_to_input_key_type(session, rows):
    lookup_df = make_df(
        session, "key string, label string", [("1", "one"), ("T1", "no number")]
    )
    assert collect_sorted_rows(
        Lookup.of(lookup_df, ["key"]).join(rows).groupBy("key", "label").count()
    ) == [(1, "one", 300)]
