"""Select the highest-scoring paths in reply trees.

Uses binary lifting: each self-join doubles the ancestor distance, so a tree of depth d needs about
log d joins, and later joins involve only sufficiently deep messages. These joins carry only ids and
sums. Message text is shuffled once, when it is joined to the selected paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsquality.functions.numbers import finite_or_null
from tsquality.operators.skew import find_hot_groups
from tsquality.workspace import materialize_with

_MESSAGE_KEY = ("conv_id", "message_id")


def select_best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on the top root-to-leaf paths, at most `branches` paths per conversation.

    `messages` has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. A path's score
    is the mean of its finite scores. Unscored paths rank last, and ties are broken by longest path,
    then by smallest leaf id.

    Returns `conv_id`, `branch` (1-based rank), `leaf_id`, the path's `score`, and each
    message's `position` (0-based), `role` and `text`.

    A message whose parent is null or missing is a root. Messages in a cycle and their descendants
    have no root and are excluded. Rows are deduplicated by id, including null, keeping the highest
    score, then the greatest parent, role and text. A null `conv_id` is treated as a regular
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    if branches < 1:
        raise ValueError("branches must be positive")
    parent_id = F.col("parent_id").cast(messages.schema["message_id"].dataType)
    edge_cols = (finite_or_null("score").alias("score"), parent_id.alias("parent_id"))
    edges = (
        messages.groupBy(*_MESSAGE_KEY)
        .agg(F.max(F.struct(*edge_cols)).alias("link"))
        .select(*_MESSAGE_KEY, "link.*")
    )
    versions = messages.select(
        *_MESSAGE_KEY, F.array(F.struct(*edge_cols, "role", "text")).alias("contents")
    )
    return _join_message_contents(
        _select_best_paths(edges, branches), versions, F.max("contents")
    )


def build_log_branches(turns: DataFrame) -> DataFrame:
    """Convert linear logs (`conv_id`, `turn`, `role`, `text`) to the `select_best_branches` output format.

    Each turn's parent is the previous turn, and null turns sort last. All rows are kept, including
    duplicates; rows with the same turn share a `position`.
    """
    messages = turns.selectExpr(
        "conv_id", "turn AS message_id", "array(struct(role, text)) AS contents"
    )
    prev_id = F.lag("message_id").over(
        Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("message_id"))
    )
    edges = (
        messages.select(*_MESSAGE_KEY)
        .distinct()
        .withColumns({"parent_id": prev_id, "score": F.lit(None).cast("double")})
    )
    return _join_message_contents(
        _select_best_paths(edges, 1), messages, F.flatten(F.collect_list("contents"))
    )


def _select_best_paths(edges: DataFrame, branches: int) -> DataFrame:
    """Return a `place` struct per message and selected path. `edges` has one `parent_id` and `score` per message."""
    # Struct join keys are never null. `is_message` distinguishes a root's null parent from a message with a null id.
    nodes = edges.selectExpr(
        "struct(conv_id, message_id AS id, true AS is_message) AS node",
        "struct(conv_id, parent_id AS id, parent_id IS NOT NULL AS is_message) AS ancestor",
        "coalesce(score, 0) AS score_sum",
        "bigint(score IS NOT NULL) AS scores",
    )
    jump_tables, rootless_nodes = _build_jump_tables(nodes)
    excluded_nodes = (
        jump_tables[0]
        .selectExpr("ancestor AS node")
        .distinct()
        .union(rootless_nodes.select("node"))
    )
    leaves = _score_leaf_paths(
        jump_tables[0].select("node").join(excluded_nodes, "node", "anti"), jump_tables
    )
    # Spark applies the window limit before the shuffle, so a wide tree does not send all its leaves to one task.
    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc("score"), F.desc("position"), F.asc_nulls_last("leaf_id")
    )
    top_leaves = leaves.withColumn("branch", F.row_number().over(rank_window)).where(
        F.col("branch") <= branches
    )
    return _expand_ancestors(top_leaves, jump_tables).selectExpr(
        "conv_id",
        "node.id AS message_id",
        "struct(branch, leaf_id, score, position) AS place",
    )


def _build_jump_tables(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return jump tables of 2^k-message chains for k = 0, 1, ..., and the nodes that never reach a root.

    Each chain spans `node` (inclusive) to `ancestor` (exclusive) and stores the sum and count of its scores.
    """
    jump_table, metrics = materialize_with(nodes, chains="count(*)")
    jump_tables = []
    while True:
        jump_tables.append(jump_table)
        prev_chain_count = metrics["chains"]
        ancestor_chains = jump_table.selectExpr(
            "struct(ancestor, score_sum, scores) AS above", "node AS ancestor"
        )
        jump_table, metrics = materialize_with(
            jump_table.where("ancestor.is_message")
            .join(ancestor_chains, "ancestor")
            .selectExpr(
                "node",
                "above.ancestor",
                "score_sum + above.score_sum AS score_sum",
                "scores + above.scores AS scores",
            ),
            chains="count(*)",
        )
        # In a tree, some chain of each length ends at the root, so an unchanged count means only cycles remain.
        if metrics["chains"] in (0, prev_chain_count):
            return jump_tables, jump_table


def _score_leaf_paths(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Compute each leaf's path `score` and `position`, applying the longest available jumps first."""
    paths = leaves.selectExpr(
        "node AS leaf", "node", "0L AS length", "0D AS total", "0L AS scored"
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        paths = paths.join(jump_table, "node", "left").selectExpr(
            "leaf",
            "coalesce(ancestor, node) AS node",
            f"length + if(ancestor IS NULL, 0, {2**level}) AS length",
            "total + coalesce(score_sum, 0) AS total",
            "scored + coalesce(scores, 0) AS scored",
        )
    return paths.selectExpr(
        "leaf AS node",
        "leaf.conv_id",
        "leaf.id AS leaf_id",
        "try_divide(total, scored) AS score",
        "length - 1 AS position",
    )


def _expand_ancestors(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf to one row per node on its path, adding ancestors at each jump distance, longest first."""
    paths = leaves
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        distance = 2**level
        paths = (
            paths.join(jump_table.select("node", "ancestor"), "node", "left")
            .withColumn(
                "up",
                F.expr(
                    f"explode(if(position >= {distance}, array(0L, {distance}L), array(0L)))"
                ),
            )
            .withColumns(
                {
                    "node": F.expr("if(up = 0, node, ancestor)"),
                    "position": F.expr("position - up"),
                }
            )
            .drop("ancestor", "up")
        )
    return paths


def _join_message_contents(
    paths: DataFrame, messages: DataFrame, contents_agg: Column
) -> DataFrame:
    """Join `role` and `text` from `messages` onto `paths`, partitioning the result by conversation.

    `contents_agg` aggregates the `contents` of rows with the same id into one array. To limit skew, hot
    conversations are first aggregated by message across all tasks, so only their selected paths are
    shuffled to a single partition.
    """

    def aggregate_path_messages(df: DataFrame) -> DataFrame:
        places_agg = F.flatten(F.collect_list("places")).alias("places")
        return (
            df.groupBy(*_MESSAGE_KEY)
            .agg(contents_agg.alias("contents"), places_agg)
            .where("size(places) > 0")
        )

    combined = messages.unionByName(
        paths.selectExpr(*_MESSAGE_KEY, "array(place) AS places"),
        allowMissingColumns=True,
    )
    if hot_groups := find_hot_groups(messages, ["conv_id"]):
        combined = combined.where(~hot_groups.condition).unionByName(
            aggregate_path_messages(combined.where(hot_groups.condition))
        )
    return (
        aggregate_path_messages(combined.repartition("conv_id"))
        .selectExpr("conv_id", "inline(places)", "contents")
        .withColumn("content", F.explode("contents"))
        .select(
            "conv_id",
            "branch",
            "leaf_id",
            "score",
            "position",
            "content.role",
            "content.text",
        )
    )
