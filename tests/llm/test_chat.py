"""Test branch selection against brute-force path enumeration, and chat template round trips. All turns are synthetic."""

from __future__ import annotations

import random
import re
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.building import LONG_TEXT, with_extra_columns
from tsquality.llm.chat import ChatTemplate, format_conversations, format_logs
from tsquality.llm.reply_trees import select_best_branches

MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn int, role string, text string"


def parse_formatted_conversations(formatted_df, template=ChatTemplate()):
    text = F.col("formatted")
    parsed_df = formatted_df.select(
        "conv_id",
        template.read_turns(text),
        template.read_masked(text, F.col("loss_spans")),
    )
    return {
        conv_id: (list(map(tuple, turns)), masked)
        for conv_id, turns, masked in parsed_df.collect()
    }


def test_best_branches_match_brute_force(session):
    rng, rows, expected = random.Random(4), [], []
    for conv_id, (size, max_lookback) in enumerate(
        [(1, 1), (19, 1), (40, 3), (60, 60), (16, 1)]
    ):
        parents = [
            None,
            *(
                rng.randrange(max(0, node - max_lookback), node)
                for node in range(1, size)
            ),
        ]
        scores = rng.choices([None, 0.0, 1.0, 2.0], k=size)
        rows += [
            (conv_id, node, parents[node], "user", f"text {node}", scores[node])
            for node in range(size)
        ]
        paths = [[leaf] for leaf in range(size) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        means = {
            path[-1]: mean(
                [scores[node] for node in path if scores[node] is not None] or [-1]
            )
            for path in paths
        }
        for branch, path in enumerate(
            sorted(paths, key=lambda path: (-means[path[-1]], -len(path), path[-1]))[
                :3
            ],
            1,
        ):
            expected += [
                (conv_id, branch, position, f"text {node}")
                for position, node in enumerate(path)
            ]
    result = select_best_branches(
        with_extra_columns(
            make_df(session, MESSAGES_SCHEMA, rows), "node", "branch", "contents"
        ),
        branches=3,
    )
    assert (
        collect_sorted_rows(result.select("conv_id", "branch", "position", "text"))
        == expected
    )


def test_formats_highest_scoring_reply_with_loss_mask(spark):
    rows = [
        (1, 1, None, "user", "Hi \U0001f600", None),
        (1, 2, 1, "assistant", "No", 0.0),
    ]
    rows.append((1, 3, 1, "assistant", "<s>Yes", 1.0))
    (result,) = format_conversations(make_df(spark, MESSAGES_SCHEMA, rows)).collect()
    prompt = "<|im_start|>user<|im_sep|>Hi \U0001f600<|im_end|><|im_start|>assistant<|im_sep|>"
    assert result.formatted == prompt + "<\\s>Yes<|im_end|>"
    assert (result.leaf_id, result.score, result.loss_spans) == (
        3,
        1.0,
        [(len(prompt), 7)],
    )


def test_handles_malformed_reply_trees(session):
    rows = [
        (1, 1, 99, "user", "parent is missing", float("nan")),
        (1, 2, 1, "assistant", "lower version", 1.0),
        *[(1, 2, 1, "assistant", "higher version", 2.0)] * 2,
        (2, 1, 2, "user", "on a cycle", None),
        (2, 2, 1, "user", "on a cycle", None),
        (2, 3, 2, "user", "below a cycle", 9.0),
        (2, 4, None, "user", "beside a cycle", None),
        (3, 1, 1, "user", "its own parent", None),
        (None, None, None, None, None, None),
    ]
    assert parse_formatted_conversations(
        format_conversations(make_df(session, MESSAGES_SCHEMA, rows))
    ) == {
        1: (
            [("user", "parent is missing"), ("assistant", "higher version")],
            ["higher version"],
        ),
        2: ([("user", "beside a cycle")], []),
        None: ([("", "")], []),
    }


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[turn]", "(says)", "{end}")]
)
def test_arbitrary_text_round_trips_without_control_token_injection(spark, template):
    rng = random.Random(5)
    partial_tokens = [
        part for token in template.controls for part in (token[:2], token[2:])
    ]
    fragments = [
        *template.controls,
        *partial_tokens,
        "\\",
        "\\\\",
        "$1",
        "\n",
        "é",
        "\U0001f600",
        "",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(239)
    ] + [LONG_TEXT]
    roles = ["user", "assistant", template.turn_end, "assistant"]
    turns = make_df(
        spark,
        TURNS_SCHEMA,
        [(n // 4, n % 4, roles[n % 4], text) for n, text in enumerate(texts)],
    )
    formatted_df = format_logs(turns, template)
    conversations = [texts[start : start + 4] for start in range(0, len(texts), 4)]
    expected = {
        conv_id: (list(zip(roles, turn_texts)), turn_texts[1::2])
        for conv_id, turn_texts in enumerate(conversations)
    }
    assert parse_formatted_conversations(formatted_df, template) == expected
    for row in formatted_df.collect():
        assert [row.formatted.count(token) for token in template.controls] == [
            4,
            4,
            4,
            0,
            0,
            0,
            0,
            0,
        ]


def test_format_logs_preserves_duplicate_tied_and_null_turns(session):
    rows = [
        (None, None, "assistant", "last"),
        (None, 7, "user", "b"),
        *[(None, 7, "assistant", None)] * 2,
    ]
    rows += [(None, 7, None, "c"), (None, 7, "user", "a")]
    turns = [
        ("assistant", ""),
        ("assistant", ""),
        ("user", "a"),
        ("user", "b"),
        ("", "c"),
        ("assistant", "last"),
    ]
    logs = with_extra_columns(
        make_df(session, TURNS_SCHEMA, rows), "score", "message_id"
    )
    assert parse_formatted_conversations(format_logs(logs)) == {
        None: (turns, ["", "", "last"])
    }


def test_texts_are_shuffled_once(spark, capsys):
    messages = make_df(
        spark, MESSAGES_SCHEMA, [(1, n, n - 1, "user", "Hi", 0.0) for n in range(5)]
    )
    format_conversations(messages).explain("formatted")
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput .*", capsys.readouterr().out, re.MULTILINE
    )
    assert (
        sum(
            bool(re.search(r"\b(contents|text|piece|buf)#", exchange))
            for exchange in exchanges
        )
        == 1
    )


def test_input_with_only_cycles_returns_no_conversations(spark):
    rows = [(1, n, (n + 1) % 3, "user", "on a cycle", None) for n in range(3)] + [
        (1, 3, 0, "user", "below it", None)
    ]
    assert format_conversations(make_df(spark, MESSAGES_SCHEMA, rows)).count() == 0


def test_empty_input_returns_no_conversations(spark):
    assert format_logs(make_df(spark, TURNS_SCHEMA, [])).count() == 0
    assert format_conversations(make_df(spark, MESSAGES_SCHEMA, [])).count() == 0


def test_rejects_template_that_allows_control_token_injection():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="##")
