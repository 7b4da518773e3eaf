"""Test preference formatting against a pure Python reference. All chat turns are synthetic."""

import random
from os.path import commonprefix

from pyspark.sql import functions as F

from paystrata.llm.preferences import ChatTemplate, format_preferences
from tests.comparison import get_physical_plan

SCHEMA = "conv_id long, turn long, role string, text string"


def create_turns_df(spark, conversations):
    return spark.createDataFrame(
        [
            (i, n, *turn)
            for i, turns in conversations.items()
            for n, turn in enumerate(turns)
        ],
        SCHEMA,
    )


def render(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def get_masked_spans(row, side):
    return [row[side][span.start : span.end] for span in row[f"{side}_mask"]]


def generate_conversation_pairs():
    rng = random.Random(1)

    def generate_turns():
        return [
            (rng.choice(["user", "assistant"]), rng.choice(["", "é😀", "a\nb"]))
            for _ in range(rng.randrange(6))
        ]

    prefixes = {i: [("system", "be kind"), *generate_turns()] for i in range(150)}
    return [
        {i: turns + generate_turns() for i, turns in prefixes.items()} for _ in range(2)
    ]


def test_random_pairs_match_reference_without_python_udf(spark):
    chosen, rejected = generate_conversation_pairs()
    result = format_preferences(
        create_turns_df(spark, chosen), create_turns_df(spark, rejected)
    )
    rows = result.collect()
    assert len(rows) == len(chosen) and "EvalPython" not in get_physical_plan(result)
    for row in rows:
        prefix = commonprefix([chosen[row.conv_id], rejected[row.conv_id]])
        assert (row.prompt_turns, row.prompt) == (len(prefix), render(prefix))
        for side, completion in (
            ("chosen", chosen[row.conv_id][len(prefix) :]),
            ("rejected", rejected[row.conv_id][len(prefix) :]),
        ):
            assert row[side] == render(completion)
            assert get_masked_spans(row, side) == [
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            ]
        assert row.trainable == bool(row.chosen_mask and row.rejected_mask)


def test_concatenated_parts_match_unsplit_output(spark):
    turn_dfs = [
        create_turns_df(spark, conversations)
        for conversations in generate_conversation_pairs()
    ]
    parts = sorted(format_preferences(*turn_dfs, turns_per_row=2).collect())
    for unsplit_row in format_preferences(*turn_dfs).collect():
        conv_parts = [part for part in parts if part.conv_id == unsplit_row.conv_id]
        assert all(
            "".join(part[name] for part in conv_parts) == unsplit_row[name]
            for name in ("prompt", "chosen", "rejected")
        )
        assert [
            text for part in conv_parts for text in get_masked_spans(part, "chosen")
        ] == get_masked_spans(unsplit_row, "chosen")


def test_turn_numbers_are_used_only_for_ordering(spark):
    chosen = [(1, 10_000, "user", "hi"), (1, 20_000, "assistant", "yes")]
    rejected = [(1, -1, "user", "hi"), (1, 7, "assistant", "no")]
    [row] = format_preferences(
        *[spark.createDataFrame(rows, SCHEMA) for rows in (chosen, rejected)]
    ).collect()
    assert (row.part, row.prompt, row.rejected) == (
        0,
        render([("user", "hi")]),
        render([("assistant", "no")]),
    )


def test_long_conversation_with_null_id_and_turn_numbers_is_split_into_parts(spark):
    turns = [("assistant", f"{index:04}") for index in range(450)]
    turn_dfs = [
        spark.createDataFrame(
            [(None, None, *turn) for turn in conversation * 2], SCHEMA
        )
        for conversation in (turns, turns[:230] + turns[240:])
    ]
    parts = sorted(
        format_preferences(*turn_dfs, turns_per_row=100).collect(),
        key=lambda row: row.part,
    )
    assert [part.prompt_turns for part in parts] == [100, 100, 30, 0, 0]
    assert [len(part.chosen_mask) for part in parts] == [0, 0, 70, 100, 50]
    assert "".join(part.rejected for part in parts) == render(turns[240:])


def test_edge_case_rows(spark):
    long_text = "x" * 500_000
    chosen = [
        (None, 5, "assistant", long_text),
        (None, None, None, None),
        (None, None, None, None),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    rejected = [(None, None, None, ""), (None, 9, "assistant", "<|im_end|>")]
    turn_dfs = [
        spark.createDataFrame(rows, SCHEMA).withColumn("part", F.lit("mine"))
        for rows in (chosen, rejected)
    ]
    rows = {row.conv_id: row for row in format_preferences(*turn_dfs).collect()}
    assert rows[None].prompt == render([("unknown", "")])
    assert (
        get_masked_spans(rows[None], "chosen"),
        get_masked_spans(rows[None], "rejected"),
    ) == ([long_text + "<|im_end|>"], ["< |im_end|><|im_end|>"])
    assert (rows[2].chosen, rows[2].rejected, rows[2].trainable) == (
        render([("user", "a"), ("user", "b")]),
        "",
        False,
    )


def test_custom_chat_template(spark):
    turn_dfs = [
        create_turns_df(spark, {1: [("human", "hi"), ("bot", reply)]})
        for reply in ("yes", "no")
    ]
    row = format_preferences(
        *turn_dfs, ChatTemplate("", ": ", "</s>", "", trained_role="bot")
    ).first()
    assert (row.prompt, row.chosen, get_masked_spans(row, "rejected")) == (
        "human: hi</s>",
        "bot: yes</s>",
        ["no</s>"],
    )


def test_empty_tables(spark):
    assert format_preferences(
        create_turns_df(spark, {}), create_turns_df(spark, {})
    ).isEmpty()
