"""Tests for conversation snapshot deduplication (checked against brute force) and rendering. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelwise.llm.chat import ChatTemplate, maximal_conversations
from reelwise.session import create_small_df
from tests.llm.support import collect_sorted_tuples

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collapse_turns(turns, **options):
    conversations = defaultdict(list)
    for row in (
        maximal_conversations(turns, **options).orderBy("conv_id", "part").collect()
    ):
        conversations[row.conv_id, row.n_copies] += map(tuple, row.messages)
    return conversations


@pytest.mark.parametrize(
    ("session", "part_turns"), [("spark", 1_024), ("shuffling_spark", 2)]
)
def test_keeps_only_maximal_conversations(request, session, part_turns):
    rng = random.Random(1)
    messages = [("user", "a"), ("assistant", "a"), ("user", "b")]
    conversations = {i: rng.choices(messages, k=rng.randint(1, 7)) for i in range(250)}
    rows = [
        (i, 3 * turn + i, *message)
        for i, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    rng.shuffle(rows)
    expected = {}
    for i, turns in conversations.items():
        ids_with_prefix = [
            j for j, other in conversations.items() if other[: len(turns)] == turns
        ]
        if all(conversations[j] == turns for j in ids_with_prefix) and i == min(
            ids_with_prefix
        ):
            expected[i, len(ids_with_prefix)] = turns
    assert (
        collapse_turns(
            create_small_df(request.getfixturevalue(session), rows, SCHEMA),
            part_turns=part_turns,
        )
        == expected
    )


def test_render_marks_assistant_turns_as_trained_spans(spark):
    rows = [
        (1, 0, "user", "Hi 😀"),
        (1, 1, "assistant", "Hé"),
        (1, 2, "user", ""),
        (1, 3, "assistant", "x" * 500_000),
    ]
    [row] = (
        ChatTemplate()
        .render(maximal_conversations(create_small_df(spark, rows, SCHEMA)))
        .collect()
    )
    assert row.text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, _, role, text in rows
    )
    assert [row.text[start:end] for start, end in row.trained_spans] == [
        f"{rows[i][3]}<|im_end|>\n" for i in (1, 3)
    ]
    assert row.n_turns == 4


def test_tied_turn_order_is_independent_of_part_size(spark):
    texts = [f"turn {i}" for i in range(7)]
    turns = create_small_df(
        spark,
        [(conv_id, 0, "user", text) for conv_id in (1, 2) for text in texts],
        SCHEMA,
    )
    sorted_by_hash = sorted(
        texts, key=lambda text: hashlib.sha256(text.encode()).hexdigest()
    )
    assert (
        collapse_turns(turns)
        == collapse_turns(turns, part_turns=3)
        == {(1, 2): [("user", text) for text in sorted_by_hash]}
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (1, None, "system", "s"),
    ]
    rows += [
        (2, 5, "user", "tie"),
        (2, 5, "assistant", "tie"),
        (None, 0, "user", "lost"),
        (3, 9, "system", "s"),
    ]
    turns = create_small_df(spark, rows, SCHEMA).withColumns(
        {"part": F.lit("x"), "messages": F.lit(1), "digest": F.lit(2)}
    )
    assert collapse_turns(turns) == {
        (1, 1): [("system", "s"), ("user", "a"), ("unknown", "")],
        (2, 1): [("assistant", "tie"), ("user", "tie")],
    }
    assert (
        collect_sorted_tuples(
            ChatTemplate().render(maximal_conversations(turns.limit(0)))
        )
        == []
    )
