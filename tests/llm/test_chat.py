"""Tests for rebuilding conversations from events and rendering them. All conversations are synthetic."""

from hashlib import sha256
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from searchtide.llm.chat import (
    TURN_END,
    TURN_START,
    ChatTemplate,
    turns_to_events,
    format_conversations,
    format_conversations_sorted,
    parse_turns,
    unescape,
)
from searchtide.llm.queries import compute_conversation_digests
from tests.llm.support import with_clashing_columns
from tests.support import make_df

EVENTS_SCHEMA = "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string, attempt int"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

adversarial_text_strategy = st.lists(
    st.sampled_from([TURN_START, TURN_END, *"<|\\\n%é🎵 ", "%0A"]), max_size=8
).map("".join)


def parse_conversations(formatted_df):
    return {row.conv_id: parse_turns(row.text) for row in formatted_df.collect()}


@given(
    st.lists(
        st.tuples(
            st.just("assistant") | adversarial_text_strategy, adversarial_text_strategy
        ),
        max_size=5,
    )
)
def test_messages_round_trip_without_turn_injection(messages):
    ((n_turns, text, spans),) = ChatTemplate().render(messages)
    assert parse_turns(text) == messages
    assert text.count("<|") == 2 * n_turns == 2 * len(messages)
    assistant_texts = [content for role, content in messages if role == "assistant"]
    assert [unescape(text[start:end]) for start, end in spans] == assistant_texts


def test_loss_span_can_include_turn_end_marker():
    template = ChatTemplate(trains_turn_end=True)
    ((_, text, [(start, end)]),) = template.render([("user", "a"), ("assistant", "b")])
    assert text[start:end] == f"b{TURN_END}"


def test_out_of_order_and_duplicate_events_resolve_to_final_messages(spark, many_tasks):
    event_log = [
        (1, 0, 1, "message", "user", "Helo", 0),
        (1, 1, 2, "message", "assistant", None, 0),
        (1, 1, 3, "delta", None, "Wrong", 0),
        (1, 0, 4, "edit", None, "Hello", None),
        (1, 1, 5, "regenerate", None, "Good", 1),
        (1, 1, 6, "delta", None, " stale", 0),
        (1, 1, 7, "delta", None, " day", 1),
        (1, 1, 8, "delta", None, "!", None),
        (1, 1, 9, "delta", None, "!", None),
        (1, 0, 10, "delta", None, " too late", None),
        (1, 2, 11, "message", "user", "Oops", 0),
        (1, 2, 12, "delete", None, None, None),
        (2, 0, 1, "delta", "assistant", "No start", 3),
        (3, 0, 1, "delete", None, None, None),
    ]
    events = make_df(
        spark, EVENTS_SCHEMA, Random(0).sample(event_log * 2, 2 * len(event_log))
    )
    assert parse_conversations(format_conversations(events)) == {
        1: [("user", "Hello"), ("assistant", "Good day!!")],
        2: [("assistant", "No start")],
        3: [],
    }


def test_unknown_event_kind_fails_job(spark):
    with pytest.raises(Exception, match="unknown kind 'wave'"):
        format_conversations(
            make_df(spark, EVENTS_SCHEMA, [(1, 0, 1, "wave", "user", "", 0)])
        ).collect()


def test_handles_edge_case_rows(spark):
    long_text = "z" * 3_000_000
    rows = [
        (None, 0, None, None),
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
    ]
    rows += [(1, -3, "system", "twice")] * 2 + [(2, 0, "assistant", long_text)]
    events = with_clashing_columns(
        turns_to_events(make_df(spark, TURNS_SCHEMA, rows)), "part", "piece"
    )
    assert parse_conversations(
        format_conversations(events).filter("conv_id IS DISTINCT FROM 1")
    ) == {
        None: [("", "")],
        2: [("assistant", long_text)],
    }
    digest = (
        compute_conversation_digests(format_conversations_sorted(events))
        .filter("conv_id = 1")
        .first()
    )
    expected_turns = b"system\ntwice\n" * 2 + b"user\na\nuser\nb\nuser\nlast\n"
    assert digest.turns_sha256 == sha256(expected_turns).hexdigest()
    assert (digest.n_turns, digest.loss_chars, digest.loss_sha256) == (
        5,
        0,
        sha256().hexdigest(),
    )
    assert (
        compute_conversation_digests(
            format_conversations_sorted(make_df(spark, EVENTS_SCHEMA, []))
        ).collect()
        == []
    )


def test_large_conversation_is_chunked_and_hashed_in_order(spark, many_tasks):
    rows = [(7, turn, "assistant", f"é<|{turn}") for turn in range(3000)]
    events = turns_to_events(make_df(spark, TURNS_SCHEMA, rows))
    template = ChatTemplate(piece_chars=999)
    formatted_df = format_conversations(events, template, turns_per_part=100)
    chunks = formatted_df.selectExpr(
        "spark_partition_id() AS task", "length(text) AS length"
    ).collect()
    assert (
        len({chunk.task for chunk in chunks}) == 4
        and max(chunk.length for chunk in chunks) < 1100
    )
    digest = compute_conversation_digests(
        format_conversations_sorted(events, template, turns_per_part=100)
    ).first()
    assistant_text = "".join(text for *_, text in rows)
    assert (digest.n_turns, digest.loss_chars) == (3000, len(assistant_text))
    assert digest.loss_sha256 == sha256(assistant_text.encode()).hexdigest()
