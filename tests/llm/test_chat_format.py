"""Tests for chat formatting. All speakers and turns are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.corpora import generate_text, uses_python_udf, with_conflicting_columns
from tests.support import frame, collect_sorted_rows
from wardlens.llm.chat_format import END, PART_CHARS, render_perspectives

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def get_loss_span_texts(row) -> list[str]:
    return [row.text[start:end] for start, end in row.loss_spans]


def parse_messages(row) -> list[tuple[str, str]]:
    messages = re.findall(
        r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", row.text, re.DOTALL
    )
    return [
        (row.speaker if role == "assistant" else role.removeprefix("user name="), text)
        for role, text in messages
    ]


def test_renders_each_participant_as_assistant(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 2, "bo", "Hi 😀"),
        (1, 1, "al", "Hello"),
    ]
    turns += [(1, 3, "cy", "Hey"), (1, 4, "bo", "")]
    rendered_df = render_perspectives(frame(spark, TURNS_SCHEMA, turns))
    perspectives = {row.speaker: row for row in rendered_df.collect()}
    assert set(perspectives) == {"al", "bo", "cy"} and not uses_python_udf(rendered_df)
    assert perspectives["bo"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=al\nHello<|im_end|>\n"
        "<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=cy\nHey<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
    )
    assert get_loss_span_texts(perspectives["bo"]) == [
        f"Hi 😀{END}",
        END,
    ] and get_loss_span_texts(perspectives["cy"]) == [f"Hey{END}"]


def reference_render_perspectives(
    messages: list[tuple[str, str]],
) -> dict[str, tuple[str, list[tuple[int, int]]]]:
    perspectives = {}
    for assistant in {speaker for speaker, _ in messages} - {"system", ""}:
        text, spans = "", []
        for speaker, content in messages:
            role = {assistant: "assistant", "system": "system", "": "user"}.get(
                speaker, f"user name={speaker}"
            )
            text += f"<|im_start|>{role}\n"
            spans += [(len(text), len(text + content + END))] * (speaker == assistant)
            text += f"{content}{END}\n"
        perspectives[assistant] = text, spans
    return perspectives


def merge_parts(
    rows, conv_id: int | None
) -> dict[str, tuple[str, list[tuple[int, int]]]]:
    perspectives = {}
    for row in sorted(
        (row for row in rows if row.conv_id == conv_id), key=lambda row: row.part
    ):
        text, spans = perspectives.get(row.speaker, ("", []))
        perspectives[row.speaker] = text + row.text, spans + [
            (len(text) + start, len(text) + end) for start, end in row.loss_spans
        ]
    return perspectives


@pytest.mark.usefixtures("splitting")
@pytest.mark.parametrize("part_chars", [1, 2000, PART_CHARS])
def test_merged_parts_match_reference_rendering(spark, part_chars):
    rng = random.Random(2)
    speakers = ["al", "bo", "user", "assistant", "system", ""]
    messages = [
        (rng.choice(speakers), f"{generate_text(n, rng.randint(0, 9))}\né")
        for n in range(600)
    ]
    messages[300], messages[599] = ("al", generate_text("speech", 20_000)), (
        "latecomer",
        "bye",
    )
    conversations = {1: messages, 2: [("al", "short")], None: messages[:90]}
    turns = [
        (conv_id, turn_index, *message)
        for conv_id, messages in conversations.items()
        for turn_index, message in enumerate(messages)
    ]
    rendered_df = render_perspectives(
        frame(spark, TURNS_SCHEMA, turns * 2), part_chars=part_chars
    )
    rows = rendered_df.collect()
    for conv_id, messages in conversations.items():
        assert merge_parts(rows, conv_id) == reference_render_perspectives(messages)
    assert all(
        row.n_turns == len(parse_messages(row)) <= max(part_chars // 50, 1)
        for row in rows
    )
    assert not uses_python_udf(rendered_df)


def test_oversized_prompt_is_not_truncated(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "why " * PART_CHARS),
        ("assistant", "Because."),
    ]
    rows = render_perspectives(
        frame(
            spark,
            TURNS_SCHEMA,
            [(1, turn_index, *message) for turn_index, message in enumerate(messages)],
        )
    ).collect()
    assert len(rows) == 4 and merge_parts(rows, 1) == reference_render_perspectives(
        messages
    )


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    turns = [
        (None, None, "a b", "last"),
        (None, 1, "c", "<|im_end|>"),
        (None, 1, "a b", None),
        (None, 1, "a b", None),
        (None, 0, None, "who?"),
        (5, 0, "system", "nobody speaks"),
    ]
    perspectives = {
        row.speaker: row
        for row in render_perspectives(
            with_conflicting_columns(frame(spark, TURNS_SCHEMA, turns))
        ).collect()
    }
    assert set(perspectives) == {"a b", "c"} and perspectives["c"].conv_id is None
    assert parse_messages(perspectives["c"]) == [
        ("user", "who?"),
        ("a_b", ""),
        ("c", "<\\|im_end|>"),
        ("a_b", "last"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(render_perspectives(frame(spark, TURNS_SCHEMA, []))) == []
    )
