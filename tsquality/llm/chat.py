"""Format conversations as training text with a loss mask."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsquality.llm.reply_trees import select_best_branches, build_log_branches


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `turn_start`, role, `role_end`, text and `turn_end`.

    Loss is computed on the text of `trained_role` turns. The markers and the `reserved` special
    tokens never appear unescaped in a role or text: a backslash is inserted after their first
    character, and existing backslashes are doubled.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        markers = (self.turn_start, self.role_end, self.turn_end)
        if any(
            other.startswith(marker[i:])
            for marker in markers
            for other in markers
            for i in range(1, len(marker))
        ):
            raise ValueError(
                "no marker may begin as a marker ends, or the end of a text could forge one"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        first_char_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of turns with their original `role` and `text`."""

        def parse_turn(turn: Column) -> Column:
            parts = F.split(
                F.substr(turn, F.lit(len(self.turn_start) + 1)),
                re.escape(self.role_end),
            )
            return F.struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def read_masked(self, formatted: Column, loss_spans: Column) -> Column:
        """Return an array of the original texts covered by `loss_spans`."""
        return F.transform(
            loss_spans,
            lambda span: self.unescape(
                F.substr(formatted, span.start + 1, span.length)
            ),
        )


def format_conversations(
    messages: DataFrame, template: ChatTemplate = ChatTemplate(), num_branches: int = 1
) -> DataFrame:
    """Build one training text for each reply tree path chosen by `select_best_branches`.

    Returns `conv_id`, `branch`, `leaf_id`, `score`, the `formatted` text, and `loss_spans`: the
    zero-based `start` and `length`, in code points, of each text from the trained role.

    A null role or text is treated as empty. Texts are never truncated. See `select_best_branches`
    for how ties, duplicate and null ids, missing parents, cycles, extra columns and empty inputs
    are handled.
    """
    return _format_branches(select_best_branches(messages, num_branches), template)


def format_logs(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format linear logs (`conv_id`, `turn`, `role`, `text`) as single-path trees; see `format_conversations`.

    All rows are kept, including duplicates. Null turns sort last, and ties are broken by role and
    text, nulls last. `leaf_id` is the last turn, and `score` is null.
    """
    return _format_branches(build_log_branches(turns), template)


def _format_branches(branches: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each branch and compute its loss spans.

    The input is already partitioned by conversation, so this adds no shuffle.
    """
    role, text = (
        template.escape(F.coalesce(col_name, F.lit("")))
        for col_name in ("role", "text")
    )
    turns = branches.withColumns(
        {
            "head": F.concat(
                F.lit(template.turn_start), role, F.lit(template.role_end)
            ),
            "body": text,
        }
    )
    turn_window = Window.partitionBy("conv_id", "branch").orderBy(
        "position", *map(F.asc_nulls_last, ("role", "text"))
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turn_end_length = len(template.turn_end)
    body_end = (
        F.sum(F.length("head") + F.length("body") + turn_end_length).over(
            cumulative_window
        )
        - turn_end_length
    )
    span = F.struct("start", F.length("body").alias("length"))
    rendered_turns = turns.withColumn(
        "start", (body_end - F.length("body")).cast("int")
    ).withColumns(
        {
            "piece": F.concat("head", "body", F.lit(template.turn_end)),
            "span": F.when(F.col("role") == template.trained_role, span),
        }
    )
    group_cols = ("conv_id", "branch", "leaf_id", "score")
    return (
        rendered_turns.groupBy(*group_cols)
        .agg(F.expr("sort_array(collect_list(struct(start, piece, span))) AS turns"))
        .selectExpr(
            *group_cols,
            "array_join(turns.piece, '') AS formatted",
            "array_compact(turns.span) AS loss_spans",
        )
    )
