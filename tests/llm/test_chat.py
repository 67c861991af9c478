"""Tests for chat formatting: exact output and round trips of adversarial text. All conversations are synthetic."""

import random

from pyspark.sql import functions as F

from pagetide.llm.chat import (
    TURN_END,
    TURN_START,
    format_conversations,
    extract_loss_span_texts,
    parse_turns,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_produces_expected_text_and_loss_spans(spark):
    turns_df = table(
        spark,
        TURN_SCHEMA,
        [(1, 1, "assistant", r"\### é</turn>"), (1, 0, "user", "😀")],
    )
    expected_text = (
        "### user:\n😀</turn>\n### assistant:\n" + r"\\#\## é<\/turn>" + "</turn>\n"
    )
    assert_same_rows(
        format_conversations(turns_df), [(1, 1, 1, expected_text, [(34, 50, 37, 54)])]
    )


def test_each_part_includes_conversation_part_count(spark, at_any_size):
    turns_df = table(
        spark,
        TURN_SCHEMA,
        [(conv_id, n, "user", "hi") for conv_id in (2, 5) for n in range(conv_id)],
    )
    parts_df = format_conversations(turns_df, turns_per_part=2).select(
        "conv_id", "part_no", "part_count"
    )
    assert_same_rows(parts_df, [(2, 1, 1), (5, 1, 3), (5, 2, 3), (5, 3, 3)])


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        *[(None, 0, None, None)] * 2,
    ]
    formatted_df = format_conversations(table(spark, TURN_SCHEMA, rows))
    turns = [("", ""), ("", ""), ("user", "a"), ("user", "b"), ("user", "last")]
    assert_same_rows(
        formatted_df.select("conv_id", parse_turns(F.col("text")), "loss_spans"),
        [(None, turns, [])],
    )
    assert format_conversations(table(spark, TURN_SCHEMA, [])).isEmpty()


def test_round_trips_adversarial_text_and_splits_long_conversations(spark, at_any_size):
    rng = random.Random(0)
    fragments = [
        "### ",
        "#",
        "</turn>",
        "</turn>\n",
        "<",
        "\\",
        "\\\\",
        ":",
        ":\n",
        "\n",
        " ",
        "é",
        "$1",
        "😀",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (
            rng.choice([0, n % 50]),
            n,
            rng.choice(["user", "assistant", fuzz_text()]),
            fuzz_text(),
        )
        for n in range(600)
    ]
    rows.append((1, 600, "assistant", "long " * 500_000))
    formatted_df = format_conversations(
        table(spark, TURN_SCHEMA, rows), turns_per_part=64
    )
    text_col = F.col("text")
    parsed_df = formatted_df.select(
        "conv_id",
        "part_no",
        text_col,
        parse_turns(text_col),
        extract_loss_span_texts(text_col, F.col("loss_spans")),
    )
    actual = sorted(collect_rows(parsed_df))

    rows.sort()
    expected_turns = [(conv_id, role, text) for conv_id, _, role, text in rows]
    assert [
        (conv_id, *turn) for conv_id, _, _, turns, _ in actual for turn in turns
    ] == expected_turns
    assert [text for *_, loss_texts in actual for text in loss_texts] == [
        text for *_, role, text in rows if role == "assistant"
    ]
    assert all(
        part.count(TURN_START) == part.count(TURN_END) == len(turns) <= 64
        for _, _, part, turns, _ in actual
    )
