"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tallyhouse.llm.queries import chat_digests
from tallyhouse.llm.tables import read_table
from tallyhouse.operators.frames import dataframe_from_rows
from tests.llm.corpus import uses_python_udf, with_clashing_columns


def create_turns_df(spark, rows):
    df = dataframe_from_rows(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return with_clashing_columns(df.repartition(3))


def in_order(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        key: [turn[2:] for turn in sorted(turns)]
        for key, turns in conversations.items()
    }


def assert_digests_match(digests_df, rows):
    expected = {}
    for conv_id, turns in in_order(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected[conv_id] = (len(turns), turns_digest, len(loss_text), loss_digest)
    assert {row.conv_id: row[1:5] for row in digests_df.collect()} == expected


def make_adversarial_rows():
    rng = random.Random(0)
    fragments = [
        *DEFAULT_TEMPLATE.markers,
        *"[<\\]>/$\n😀",
        "[\\INST]",
        "<\\\\/s>",
        "INST]",
        "s>",
        "hi ",
    ]
    roles = ["user", "assistant", "assistant", "system", "tool", "a[TEXT]\n", "", None]

    def generate_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(fragments, k=rng.randint(0, 6)))
        )

    conv_ids = [None, *range(40)]
    turn_numbers = [None, *range(6)]
    rows = [
        (*map(rng.choice, [conv_ids, turn_numbers, roles]), generate_text())
        for _ in range(400)
    ]
    return [*rows, *rows[:20], (77, 0, "assistant", "[INST] long " * 50_000)]


def test_merges_consecutive_turns_with_same_role(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("user", "</s>?"),
        ("assistant", "Yes 😀"),
    ]
    rows = [
        (1, turn, *message) for turn, message in enumerate([*messages, ("tool", "7")])
    ]
    formatted_df = format_conversations(create_turns_df(spark, rows))
    text = "<s>[SYS]Be brief.[/SYS][INST]Hi[MORE]<\\/s>?[/INST][REPLY]Yes 😀</s>"
    expected = (
        1,
        0,
        False,
        f"{text}[ROLE]tool[TEXT]7[/ROLE]",
        [(text.index("Yes"), 5)],
    )
    assert formatted_df.collect() == [expected] and not uses_python_udf(formatted_df)


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rows = make_adversarial_rows()
    assert_digests_match(chat_digests(create_turns_df(spark, rows)), rows)


def test_splits_long_conversation_into_bounded_segments(spark, tiny_tasks):
    rows = [
        (1, i // 9, "user" if i % 3 else "assistant", str(i % 2)) for i in range(95)
    ]
    formatted_df = format_conversations(
        create_turns_df(spark, [*rows, (2, 0, "user", "x")]), DEFAULT_TEMPLATE, 10
    )
    parsed_df = formatted_df.withColumn("turns", parse_turns(col("formatted")))
    *segments, unsplit = parsed_df.orderBy("conv_id", "segment").collect()
    assert [len(segment.turns) for segment in segments] == [10] * 9 + [5]
    assert [turn for segment in segments for turn in segment.turns] == in_order(rows)[1]
    assert (unsplit.segment, unsplit.turns) == (0, [("user", "x")])
    assert all(segment.is_split for segment in segments) and not unsplit.is_split


def test_custom_template_can_include_closing_marker_in_loss(spark):
    roles = {role: (f"<|{role}|>", "<|end|>") for role in ("user", "assistant")}
    template = ChatTemplate(roles=roles, trains_closing=True)
    rows = [(1, 0, "user", "<|end|>"), (1, 1, "assistant", "no")]
    formatted_col = col("formatted")
    spans_col = col("loss_spans")
    parsed_df = format_conversations(create_turns_df(spark, rows), template).select(
        parse_turns(formatted_col, template),
        extract_loss_text(formatted_col, spans_col, template),
    )
    assert parsed_df.first() == (in_order(rows)[1], "no<|end|>")


@pytest.mark.parametrize("settings", [{"begin": "BOS"}, {"next_turn": "[INST]"}])
def test_rejects_template_that_cannot_round_trip(settings):
    with pytest.raises(ValueError):
        ChatTemplate(**settings)


def test_empty_input_returns_no_conversations(spark):
    assert chat_digests(create_turns_df(spark, [])).collect() == []


def test_report_round_trips_sample_data_and_long_conversation(spark, sample_dir):
    long_conversation = [
        (-5, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(700)
    ]
    rows = [
        *read_table(spark, sample_dir, "conversations").collect(),
        *long_conversation,
    ]
    assert_digests_match(chat_digests(create_turns_df(spark, rows)), rows)
