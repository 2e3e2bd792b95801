"""Distributed connected components for graphs of any size.

Uses the alternating large-star/small-star algorithm (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). The edge count never increases, and a path of n nodes converges in
about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsquality.operators.joins import Lookup
from tsquality.workspace import checkpoint_with


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `component`, identified by the smallest reachable node.

    `edge_list_df` must have two columns of the same type. Edges are undirected; duplicate edges,
    self-loops and edges with a null endpoint are ignored.
    """
    valid_edges_df = edge_list_df.toDF("one", "other").where("one != other")
    edges_df = valid_edges_df.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS lower"
    )
    while True:
        edges_df, metrics = checkpoint_with(edges_df.distinct(), edges="count(*)")
        # Large-star: replace each edge's lower endpoint with that endpoint's minimum neighbour.
        parents = Lookup.of(
            edges_df.groupBy("node").agg(F.min("lower")).toDF("lower", "onward"),
            ["lower"],
        )
        rewired_df = parents.join(edges_df, "left", metrics["edges"]).withColumn(
            "lower", F.coalesce("onward", "lower")
        )
        # Small-star: connect each node and all its lower neighbours to the minimum among them.
        per_node_df = rewired_df.groupBy("node").agg(
            F.expr("min(lower) AS component"),
            F.expr("count(onward) > 0 OR min(lower) < max(lower) AS moved"),
        )
        components = Lookup.of(per_node_df, ["node"], moved="count_if(moved)")
        members_df = components.rows.select("node", "component")
        if not components.metrics["moved"]:
            return members_df.union(
                members_df.selectExpr("component AS node", "component").distinct()
            )
        neighbours_df = components.join(rewired_df, largest=metrics["edges"]).where(
            "lower != component"
        )
        edges_df = members_df.union(neighbours_df.select("lower", "component")).toDF(
            "node", "lower"
        )
