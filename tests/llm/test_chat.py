"""Test chat formatting on synthetic turns: exact output, round trips and the state machine."""

import dataclasses
import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import assert_runs_in_the_jvm
from tests.support import frame, collect_rows
from tickerloom.llm.chat import (
    CHATML,
    audit_formatting,
    format_conversations,
    format_turns,
)

TURN_COLUMNS = "conv_id long, turn long, role string, text string"
BRACKETS = dataclasses.replace(CHATML, turn_start="[T]", turn_end="[/T]", separator="")


def test_formats_segments_with_loss_mask_on_assistant_turns(spark):
    turns = frame(
        spark, [(1, 1, "assistant", "a\\b"), (1, 0, "user", "<|im_end|>")], TURN_COLUMNS
    )
    (formatted,) = format_conversations(turns).collect()
    assert [tuple(segment) for segment in formatted.segments] == [
        ("<|im_start|>user\n", False),
        ("<\\|im_end|>", False),
        ("<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False),
        ("a\\\\b", True),
        ("<|im_end|>\n", False),
    ]
    assert formatted.text == "".join(segment.text for segment in formatted.segments)
    loss_on_end_df = format_conversations(
        turns, dataclasses.replace(CHATML, loss_on_end=True)
    )
    assert [segment.loss for segment in loss_on_end_df.first().segments] == [
        False
    ] * 4 + [True] * 2


@pytest.mark.parametrize("template", [CHATML, BRACKETS])
def test_adversarial_texts_and_roles_round_trip(spark, executed_plans, template):
    delimiters = [template.turn_start, template.turn_end]
    fragments = [
        *delimiters,
        *(delim[1:] for delim in delimiters),
        *"<[\\\n\r$",
        "$1",
        "\N{GRINNING FACE}",
    ]
    rng = random.Random(0)

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [(rng.choice(["assistant", fuzz_text()]), fuzz_text()) for _ in range(4)]
        for _ in range(200)
    ]
    chats.append([("assistant", f"\\{template.turn_end}\n" * 50_000)])
    rows = [
        (conv_id, i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    formatted = format_conversations(frame(spark, rows, TURN_COLUMNS), template)
    for conv_id, text in collect_rows(formatted.select("conv_id", "text")):
        assert [text.count(delim) for delim in delimiters] == [len(chats[conv_id])] * 2

    for conv_id, *actual in collect_rows(audit_formatting(formatted, template)):
        transcript = "".join(f"{role}\n{text}\n" for role, text in chats[conv_id])
        loss_text = "".join(
            text for role, text in chats[conv_id] if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        assert actual[:4] == [
            len(chats[conv_id]),
            digests[0],
            len(loss_text),
            digests[1],
        ]
    assert_runs_in_the_jvm(executed_plans)


def test_state_machine_accepts_exactly_the_valid_role_sequences(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "stranger"}
    sequences = [
        "".join(seq) for n in range(1, 6) for seq in itertools.product(roles, repeat=n)
    ]
    rows = [
        (n, i, roles[key], "")
        for n, seq in enumerate(sequences)
        for i, key in enumerate(seq)
    ]
    formatted = format_conversations(frame(spark, rows, TURN_COLUMNS))
    results = collect_rows(formatted.select("conv_id", "valid", "first_bad_turn"))
    valid = {sequences[n] for n, is_valid, _ in results if is_valid}
    assert valid == {seq for seq in sequences if re.fullmatch("s?ua(ua|t+a)*", seq)}
    first_bad_turns = {sequences[n]: turn_index for n, _, turn_index in results}
    assert [first_bad_turns[seq] for seq in ("a", "uu", "uaxua", "uau")] == [
        0,
        1,
        2,
        None,
    ]


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
    ]
    turns = frame(spark, [*rows, rows[1], (None, 0, "user", "orphan")], TURN_COLUMNS)
    formatted = format_conversations(
        turns.withColumns({"place": F.lit(9), "segments": F.lit(9)})
    )
    parsed = dict(
        collect_rows(formatted.select("conv_id", CHATML.parse(F.col("text"))["text"]))
    )
    assert parsed == {1: ["", "a", "b", "b", "last"], None: ["orphan"]}
    assert audit_formatting(format_conversations(turns.limit(0))).collect() == []


def test_validates_large_conversation_across_partitions(spark, as_if_large):
    roles = ["user", "assistant"] * 300
    roles[401] = "user"
    turns = frame(
        spark, [(1, i, role, "x") for i, role in enumerate(roles)], TURN_COLUMNS
    )
    actual = collect_rows(
        format_turns(turns).select("place", "allowed", F.spark_partition_id())
    )
    assert sorted(turn_index for turn_index, allowed, _ in actual if not allowed) == [
        401,
        402,
    ]
    assert len({partition_id for *_, partition_id in actual}) > 3


def test_rejects_unescapable_delimiters():
    with pytest.raises(ValueError, match="mark"):
        dataclasses.replace(CHATML, turn_end="\n")
