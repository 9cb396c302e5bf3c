"""Tests for conversation rendering. All chat turns here are synthetic."""

import random
from collections import defaultdict

import pytest

from starmart.llm.chat import ChatTemplate, render_conversations
from starmart.llm.queries import chat_texts
from tests.llm.corpora import collect_by_id, read_stored_rows, table

SCHEMA = "conv_id long, turn long, role string, text string"


def reference_impl(rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(set(rows)):
        conversations[conv_id].append((role, text))
    deduplicated = {}
    for conv_id, conversation in conversations.items():
        duplicate_ids = [
            other_id
            for other_id, turns in conversations.items()
            if turns == conversation
        ]
        is_proper_prefix = any(
            turns[:-1][: len(conversation)] == conversation
            for turns in conversations.values()
        )
        if conv_id == min(duplicate_ids) and not is_proper_prefix:
            text = "".join(
                f"<|im_start|>{role}\n{content}<|im_end|>\n"
                for role, content in conversation
            )
            deduplicated[conv_id] = (len(conversation), len(duplicate_ids), text)
    return deduplicated


def reassemble_conversations(rendered_df):
    conversations = {}
    for row in rendered_df.orderBy("part").collect():
        turn_count, _, text = conversations.get(row.conv_id, (0, 0, ""))
        conversations[row.conv_id] = (
            turn_count + row.n_turns,
            row.n_copies,
            text + row.text,
        )
    return conversations


def test_sample_matches_brute_force(spark, sample):
    rows = [tuple(turn.values()) for turn in read_stored_rows(sample, "conversations")]
    assert reassemble_conversations(chat_texts(spark, sample)) == reference_impl(rows)


@pytest.mark.parametrize("part_turns", [1000, 2])
def test_snapshots_and_branches_match_brute_force(spark, as_if_large, part_turns):
    rng = random.Random(1)
    rows = [
        (
            conv_id,
            conv_id + turn * (1 + conv_id % 3),
            ("user", "assistant")[turn % 2],
            content,
        )
        for conv_id in range(200)
        for turn, content in enumerate(rng.choices("ab", k=rng.randint(1, 6)))
    ]
    rows += rows[::7]
    result_df = render_conversations(table(spark, rows, SCHEMA), part_turns=part_turns)
    assert reassemble_conversations(result_df) == reference_impl(rows)
    assert max(row.n_turns for row in result_df.collect()) == min(part_turns, 6)


def test_trained_spans_cover_assistant_responses(spark):
    messages = [
        ("system", "Be brief"),
        ("user", "Hi 😀"),
        ("assistant", "Olá"),
        ("assistant", ""),
    ]
    turns_df = table(spark, [(1, n, *turn) for n, turn in enumerate(messages)], SCHEMA)
    row = render_conversations(turns_df).first()
    responses = [row.text[start:end] for start, end in row.trained_spans]
    assert responses == ["Olá<|im_end|>\n", "<|im_end|>\n"]


def test_handles_edge_case_rows(spark):
    long_text = "x" * 1_000_000
    rows = [
        (1, None, "u", "last"),
        (1, 0, "u", "b"),
        (1, 0, "u", "a"),
        (1, 0, "u", "a"),
    ]
    rows += [
        (1, 1, None, None),
        (None, 0, "u", "lost"),
        (2, 0, "u", long_text),
        (3, 0, "u", f"{long_text}y"),
    ]
    rows += [(4, 0, "ab", "c"), (5, 0, "a", "bc"), (6, 9, "u", "a")]
    actual = collect_by_id(
        render_conversations(table(spark, rows, SCHEMA), ChatTemplate("", ":", ";"))
    )
    assert {conv_id: row.text for conv_id, row in actual.items()} == {
        1: "u:a;u:b;unknown:;u:last;",
        None: "u:lost;",
        2: f"u:{long_text};",
        3: f"u:{long_text}y;",
        4: "ab:c;",
        5: "a:bc;",
    }


def test_empty_table(spark):
    assert render_conversations(table(spark, [], SCHEMA)).collect() == []
