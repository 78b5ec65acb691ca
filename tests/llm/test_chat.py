"""Folding chat events and rendering them. All turns are made up for the tests."""

import hashlib
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_df
from windrow.llm.chat import EVENT_SCHEMA, format_conversations, digest_conversations
from windrow.llm.chat_template import CONTROL_STRINGS, escape, parse, render, unescape

FRAGMENTS = [
    *CONTROL_STRINGS,
    "\\",
    "<",
    "[",
    "/",
    "s>",
    "INST]",
    " ",
    "\n",
    "é",
    "\U0001f600",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | TEXTS


def make_event(
    seq, turn, kind, text=None, role=None, *, attempt=None, conv_id=1, message_id=None
):
    return conv_id, seq, turn, message_id, kind, attempt, role, text


def format_events(spark, events, **options):
    shuffled = Random(1).sample(events, len(events))
    return format_conversations(make_df(spark, shuffled, EVENT_SCHEMA), **options)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.tuples(ROLES, TEXTS), max_size=4))
def test_render_round_trips_and_loss_spans_cover_only_assistant_turns(turns):
    text, spans = render(turns)
    assert list(parse(text)) == turns
    span_texts = [unescape(text[start:end]) for start, end in spans]
    assert span_texts == [content for role, content in turns if role == "assistant"]
    assert not any(
        token in escape(content) for _, content in turns for token in CONTROL_STRINGS
    )


@pytest.mark.parametrize("text", ["stray", "[INST] unclosed", "<s>a</s> "])
def test_parse_rejects_malformed_text(text):
    with pytest.raises(ValueError):
        list(parse(text))


def test_applies_deltas_edits_regenerations_and_deletions_in_sequence_order(spark):
    events = [
        make_event(1, 0, "message", "What is 2+", "user"),
        make_event(2, 1, "message", "", "assistant"),
        make_event(3, 1, "delta", "Par"),
        make_event(4, 0, "edit", "What is 2+2?"),
        make_event(5, 1, "regenerate", attempt=1),
        make_event(6, 1, "delta", "It is", attempt=1),
        make_event(7, 1, "delta", "don?"),
        *[make_event(8, 1, "delta", " 4.</s>", attempt=1)] * 2,
        make_event(9, 2, "message", "Oops", "user"),
        make_event(10, 2, "delete"),
        make_event(11, 2, "edit", "Too late"),
    ]
    ((_, _, text, spans),) = format_events(spark, events).collect()
    assert text == r"[INST] What is 2+2? [/INST]<s>It is 4.<\/s></s>"
    assert [text[start:end] for start, end in spans] == [r"It is 4.<\/s>"]


def test_handles_nulls_ties_and_missing_events(spark):
    events = [
        make_event(1, None, "message", "last", "user"),
        make_event(None, 0, "delta", "c"),
        make_event(1, 0, "delta", "b", "assistant"),
        make_event(1, 0, "delta", "a"),
        make_event(2, 0, "message", None, message_id=5),
        make_event(3, 0, "typing", "skipped"),
        make_event(3, 0, None, "skipped"),
        make_event(1, -(2**63), "message", "orphan", "system", conv_id=None),
    ]
    parts = collect_sorted_rows(format_events(spark, events), "conv_id", "part", "text")
    assert [(conv_id, list(parse(text))) for conv_id, _, text in parts] == [
        (None, [("system", "orphan")]),
        (1, [("assistant", "abc"), ("", "")]),
        (1, [("user", "last")]),
    ]


def test_long_conversation_is_split_into_parts_without_data_loss(spark):
    turns = [("assistant" if n % 2 else "user", f"é [INST] {n}") for n in range(500)]
    turns[7] = ("assistant", "long \\ " * 300_000)
    events = [
        make_event(n, n, "message", text, role) for n, (role, text) in enumerate(turns)
    ]
    parts_df = format_events(spark, events, turns_per_part=64)
    assert parts_df.count() == 8

    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    expected = (
        1,
        500,
        hash_text(transcript),
        len(assistant_text),
        hash_text(assistant_text),
        len(render(turns)[0]),
    )
    assert collect_sorted_rows(digest_conversations(parts_df)) == [expected]


def test_handles_empty_event_log(spark):
    assert digest_conversations(format_events(spark, [])).isEmpty()
