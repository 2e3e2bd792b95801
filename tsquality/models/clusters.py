"""k-means clustering of turbines by their power output percentiles.

Lloyd's algorithm is initialized from equal-sized buckets ordered by p75 instead of from random
centroids. The result is deterministic and never worse than the initial bucketing.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tsquality.operators.groups import Groups
from tsquality.operators.quantiles import group_sorted_values, percentile, rank_values
from tsquality.workspace import checkpoint_with

PERCENTILES = (25, 50, 75, 90)
_PERCENTILE_COLUMNS = [f"p{percent}" for percent in PERCENTILES]

_MAX_ITERATIONS = 20
_MIN_IMPROVEMENT = 0.01

Point = Sequence[float]


def cluster_turbines(readings: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return the percentiles, `cluster_id` and `distance` to the centroid for each turbine with power values."""
    values = readings.where("power_output IS NOT NULL").selectExpr(
        "turbine_id", "power_output AS value"
    )
    ranked = rank_values(group_sorted_values(values, ["turbine_id"])).rows
    points = ranked.groupBy("turbine_id").agg(
        *(percentile(percent).alias(f"p{percent}") for percent in PERCENTILES)
    )
    points, metrics = checkpoint_with(points, size="count(*)")
    if not metrics["size"]:
        return points.selectExpr("*", "0 AS cluster_id", "0D AS distance")
    assigned, clusters = _run_kmeans(
        points, _init_centroids(points, metrics["size"], num_clusters), num_clusters
    )
    cost_cases = " ".join(
        f"WHEN {cluster.cluster_id} THEN {_squared_distance(cluster.mean)}"
        for cluster in clusters
    )
    return assigned.selectExpr(
        *points.columns,
        "cluster_id",
        f"sqrt(CASE cluster_id {cost_cases} END) AS distance",
    )


def _init_centroids(
    points: DataFrame, num_points: int, num_clusters: int
) -> list[Point]:
    """Return the centroids of equal-sized buckets ordered by p75, then id. Earlier buckets take the remainder."""
    fleet = Groups.of(
        points.selectExpr("*", "0 AS fleet"),
        ["fleet"],
        ["p75", "turbine_id"],
        largest=num_points,
    )
    bucket_starts = [
        i * (num_points // num_clusters) + min(i, num_points % num_clusters)
        for i in range(num_clusters)
    ]
    bucket = F.expr(" + ".join(f"int(place >= {start})" for start in bucket_starts))
    return [
        mean
        for _, mean in sorted(
            fleet.numbered("place").rows.groupBy(bucket).agg(_centroid()).collect()
        )
    ]


def _run_kmeans(
    points: DataFrame, centroids: list[Point], num_clusters: int
) -> tuple[DataFrame, list[Row]]:
    """Run Lloyd's algorithm until convergence or the iteration limit, reseeding empty clusters at distant points."""
    previous_cost = math.inf
    for iteration in range(1, 2 * _MAX_ITERATIONS):
        assigned = _assign_clusters(points, centroids)
        clusters = _summarise_clusters(assigned)
        centroids = [cluster.mean for cluster in clusters]
        cost = sum(cluster.cost for cluster in clusters)
        splittable = [cluster for cluster in clusters if cluster.is_divisible]
        if len(clusters) < num_clusters and splittable:
            centroids.append(max(splittable, key=lambda cluster: cluster.cost).farthest)
        elif iteration >= _MAX_ITERATIONS or cost >= previous_cost * (
            1 - _MIN_IMPROVEMENT
        ):
            break
        previous_cost = cost
    return assigned, clusters


def _assign_clusters(points: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    candidates = ", ".join(
        f"struct({_squared_distance(centroid)} AS cost, {i} AS cluster_id)"
        for i, centroid in enumerate(centroids)
    )
    return points.selectExpr("*", f"array_min(array({candidates})) AS nearest").select(
        "*", "nearest.*"
    )


def _summarise_clusters(assigned: DataFrame) -> list[Row]:
    """Collect one summary row per non-empty cluster."""
    return sorted(
        assigned.groupBy("cluster_id")
        .agg(
            _centroid(),
            F.expr("sum(cost) AS cost"),
            F.expr(
                " OR ".join(
                    f"min({name}) < max({name})" for name in _PERCENTILE_COLUMNS
                )
                + " AS is_divisible"
            ),
            F.expr(
                f"slice(max(array(cost, {', '.join(_PERCENTILE_COLUMNS)})), 2, {len(_PERCENTILE_COLUMNS)}) AS farthest"
            ),
        )
        .collect()
    )


def _centroid() -> Column:
    return F.array(*map(F.avg, _PERCENTILE_COLUMNS)).alias("mean")


def _squared_distance(centroid: Point) -> str:
    return " + ".join(
        f"pow({name} - {value!r}D, 2)"
        for name, value in zip(_PERCENTILE_COLUMNS, centroid)
    )
