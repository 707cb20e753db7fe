"""Tests for chat formatting, using exact round trips and hand-computed spans. All chat turns are synthetic."""

import hashlib
import re
from collections import defaultdict

from hypothesis import given, settings, strategies

from brackish.llm.audits import compute_conversation_digests
from brackish.llm.chat import format_conversations, render
from brackish.llm.chat_templates import (
    CONTROL_STRINGS,
    Message,
    bracket_template,
    escape,
    parse_bracketed,
    unescape,
)
from brackish.session import session_settings
from tests.llm.support import sample_rows, table
from tests.support import assert_same_rows

FRAGMENTS = [*CONTROL_STRINGS, *"\\[<ab\n🌊", "INST]", "/s>"]
TEXTS = strategies.lists(strategies.sampled_from(FRAGMENTS), max_size=8).map("".join)
MESSAGES = strategies.builds(
    Message, strategies.sampled_from(["system", "user", "assistant"]) | TEXTS, TEXTS
)
DIALOGUE = [
    Message("system", "Be brief"),
    Message("user", " user "),
    Message("assistant", "(hm) a"),
] * 2


def extract_span_texts(template) -> tuple[bool, list[str]]:
    formatted, rewritten, spans = render(template, DIALOGUE)
    return rewritten, [formatted[span.text_start : span.text_end] for span in spans]


def expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations, digests = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is None, turn or 0, Message(role or "", text or ""))
        )
    for conv_id, turns in conversations.items():
        messages = [message for _, _, message in sorted(turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        digests.append(
            (
                conv_id,
                len(turns),
                transcript_hash,
                len(loss_text),
                loss_hash,
                len(bracket_template(messages)),
                False,
            )
        )
    return digests


@given(strategies.lists(MESSAGES, min_size=1, max_size=5))
@settings(deadline=None, database=None, max_examples=300)
def test_messages_round_trip_via_delimiters_and_spans(messages):
    formatted, rewritten, spans = render(bracket_template, messages)
    assert list(parse_bracketed(formatted)) == messages and not rewritten
    assert [unescape(formatted[span.text_start : span.text_end]) for span in spans] == [
        text for _, text in messages
    ]
    assert [formatted[span.start : span.end] for span in spans] == [
        bracket_template([message]) for message in messages
    ]
    assert not any(
        control in escape(text) for _, text in messages for control in CONTROL_STRINGS
    )


def test_finds_spans_when_template_trims_text_and_adds_preamble():
    def template(messages):
        return "<begin>" + "".join(
            f"<{role}>{text.strip()}<end>\n" for role, text in messages
        )

    assert extract_span_texts(template) == (False, ["Be brief", "user", "(hm) a"] * 2)


def test_detects_template_that_drops_earlier_reasoning():
    def template(messages):
        *earlier, last = (f"{role}: {text}\n" for role, text in messages)
        return re.sub(r"\(.*?\) ", "", "".join(earlier)) + last

    assert extract_span_texts(template) == (
        True,
        ["Be brief", " user ", "a", "Be brief", " user ", "(hm) a"],
    )


def test_detects_template_that_moves_system_prompt():
    def template(messages):
        prompts = [text for role, text in messages if role == "system"]
        return (
            "".join(f"{role}: {text}\n" for role, text in messages if role != "system")
            + f"Rules: {prompts[-1]}"
        )

    assert extract_span_texts(template) == (
        True,
        ["", " user ", "(hm) a", "Be brief", " user ", "(hm) a"],
    )


def test_edge_case_and_long_conversations_round_trip(spark):
    rows = [
        (1, 2, "assistant", None),
        (1, None, "assistant", "last"),
        (1, -1, None, "</s>"),
        (1, 0, "tool", ""),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (None, 0, "assistant", "é[INST]" * 50_000),
    ]
    rows += [
        (3, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(3000)
    ]
    rows += [(4, 0, "assistant", "again")] * 300
    turns_df = table(spark, rows[::-1], "conversations")
    assert (
        max(len(row.spans) for row in format_conversations(turns_df).collect()) == 128
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(compute_conversation_digests(turns_df), expected_digests(rows))


def test_empty_input_returns_no_conversations(spark):
    assert compute_conversation_digests(table(spark, [], "conversations")).isEmpty()


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = sample_rows(sample_dir, "conversations")
    assert_same_rows(
        compute_conversation_digests(table(spark, rows, "conversations")),
        expected_digests(rows),
    )
