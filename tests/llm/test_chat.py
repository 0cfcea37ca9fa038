"""Tests for chat formatting and validation. All inline conversation turns are synthetic."""

from collections import defaultdict
from dataclasses import replace
from hashlib import sha256
from itertools import product

import pytest

from tests.llm.helpers import collect_by_id, uses_python_udf, read_table_rows
from tillroll.llm import chat, jobs
from tillroll.llm.chat import CHATML, ROLE_PLACEHOLDER, TEXT_PLACEHOLDER, Segment

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        digests[conv_id] = (len(turns), full_digest, len(loss_text), loss_digest)
    return digests


def collect_round_trip_digests(formatted_df):
    return {
        row[0]: row[1:5]
        for row in chat.compute_round_trip_digests(formatted_df).collect()
    }


def test_loss_mask_covers_only_assistant_text(spark):
    turns_df = spark.createDataFrame(
        [(1, 1, "assistant", "Hi"), (1, 0, "user", "<|im_end|>")], TURNS_SCHEMA
    )
    (row,) = chat.format_conversations(turns_df).collect()
    assert "".join(segment.text for segment in row.segments) == (
        "<|im_start|>user\n␛2;<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
    )
    assert [segment.text for segment in row.segments if segment.loss] == ["Hi"]


def test_shared_conversations_round_trip_without_python_udf(spark, data_dir):
    formatted_df = jobs.format_chats(spark, data_dir("sf0.01"))
    rows = [
        row.values() for row in read_table_rows(data_dir("sf0.01"), "conversations")
    ]
    assert collect_round_trip_digests(formatted_df) == expected_digests(rows)
    assert not uses_python_udf(chat.compute_round_trip_digests(formatted_df))


def test_adversarial_and_edge_case_turns_round_trip(spark):
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<|im_",
        "end|>",
        "␛",
        "␛0;",
        "2;",
        "\n",
        "$1\\",
        "😀",
    ]
    adversarial_texts = ["".join(parts) for parts in product(fragments, repeat=3)]
    rows = [(1, 5 * i, "assistant", text) for i, text in enumerate(adversarial_texts)]
    rows += [(2, -i, text, "x") for i, text in enumerate(adversarial_texts)]
    rows += [
        (3, 0, "user", None),
        (3, None, None, "b"),
        (3, 1, "assistant", "y" * 500_000),
    ]
    rows += [(None, 0, "assistant", "b"), *[(None, 0, "assistant", "a")] * 2]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS segments"
    )
    assert collect_round_trip_digests(
        chat.format_conversations(turns_df)
    ) == expected_digests(rows)
    assert (
        collect_round_trip_digests(chat.format_conversations(turns_df.limit(0))) == {}
    )


@pytest.mark.parametrize("step", [1, 700])
def test_validation_matches_state_machine_for_all_role_sequences(spark, step):
    roles = ["system", "user", "assistant", "tool", None]
    sequences = [
        sequence for length in range(1, 5) for sequence in product(roles, repeat=length)
    ]
    rows = [
        (i, step * pos, role, "")
        for i, sequence in enumerate(sequences)
        for pos, role in enumerate(sequence)
    ]
    actual = collect_by_id(
        chat.validate_conversations(spark.createDataFrame(rows, TURNS_SCHEMA)),
        "conv_id",
    )
    for conv_id, sequence in enumerate(sequences):
        state, invalid_pos = "opening", None
        for pos, role in enumerate(sequence):
            if (state := CHATML.transitions[state].get(role)) is None:
                invalid_pos = pos
                break
        assert actual[conv_id][1:] == (
            len(sequence),
            invalid_pos,
            invalid_pos is None,
            state == "answered",
        )


def test_custom_template_can_include_end_marker_in_loss(spark):
    loss_segments = (Segment(TEXT_PLACEHOLDER, ("bot",)), Segment("[end]", ("bot",)))
    template = chat.ChatTemplate(
        {"any": {"me": "any", "bot": "any"}},
        ("any",),
        (Segment(ROLE_PLACEHOLDER), Segment(": "), *loss_segments),
        (),
    )
    turns_df = spark.createDataFrame(
        [(1, 0, "bot", "a"), (1, 1, "me", "b")], TURNS_SCHEMA
    )
    (row,) = chat.format_conversations(turns_df, template).collect()
    assert [segment.text for segment in row.segments if segment.loss] == ["a", "[end]"]
    assert row.is_complete


@pytest.mark.parametrize(
    "change",
    [
        {"control_strings": ("###",)},
        {"final_states": ("gone",)},
        {"segments": (Segment(TEXT_PLACEHOLDER),)},
    ],
)
def test_rejects_templates_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(CHATML, **change)
