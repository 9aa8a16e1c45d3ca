"""Build training text from conversation event logs.

A log row has ``conv_id``, ``turn`` (the position in the conversation), ``seq`` (the event order),
``kind``, ``role``, ``text`` and ``attempt``. Each event kind acts on the turn's latest message:

``message``     adds a message
``delta``       appends streamed text, unless it belongs to another attempt or comes after an edit
``edit``        replaces the text and ends its stream
``regenerate``  discards the text and starts the given attempt with the event's text
``delete``      removes the message

Logs are partitioned by conversation, sorted by sequence and replayed as a stream, so a task holds one
message and one output piece at a time. Long conversations are split across tasks by turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtide.llm.batches import map_rows
from searchtide.operators.joins import broadcast_if_small, join_null_safe
from searchtide.workspace import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURNS_PER_PART = 1024

_TURN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


class Event(NamedTuple):
    conv_id: Any
    part: int | None
    turn: int | None
    seq: int | None
    kind: str
    role: str | None
    text: str
    attempt: int | None


@dataclass
class _Message:
    role: str | None
    attempt: int | None
    pieces: list[str]
    is_streaming: bool = True
    is_deleted: bool = False

    def apply(self, event: Event) -> None:
        self.role = self.role or event.role
        if event.kind == "delta":
            if self.is_streaming and event.attempt in (None, self.attempt):
                self.pieces.append(event.text)
        elif event.kind in ("message", "regenerate", "edit", "delete"):
            self.pieces, self.attempt = [event.text], event.attempt
            self.is_streaming = event.kind in ("message", "regenerate")
            self.is_deleted = event.kind == "delete"
        else:
            raise ValueError(
                f"Conversation {event.conv_id} has an event of unknown kind {event.kind!r}"
            )


def escape(text: str) -> str:
    """Escape the special token prefix ``<|`` by inserting one more backslash between its characters."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse rendered ChatML back into (role, text) pairs."""
    return [(unquote(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def replay_events(events: Iterable[Event]) -> Iterator[tuple[str, str]]:
    """Replay one conversation's ordered events and yield the final role and text of each message."""
    message = previous = None
    for event in events:
        if event == previous and event.seq is not None:
            continue
        if previous is None or event.turn != previous.turn or event.kind == "message":
            yield from _finalize_message(message)
            message = _Message(event.role, event.attempt, [])
        message.apply(event)
        previous = event
    yield from _finalize_message(message)


def _finalize_message(message: _Message | None) -> list[tuple[str, str]]:
    return (
        []
        if message is None or message.is_deleted
        else [(message.role or "", "".join(message.pieces))]
    )


@dataclass(frozen=True)
class ChatTemplate:
    """ChatML template. The loss covers the text of ``trained_roles`` and, optionally, their end markers."""

    trained_roles: tuple[str, ...] = ("assistant",)
    trains_turn_end: bool = False
    piece_chars: int = 1 << 20

    def render(
        self, messages: Iterable[tuple[str, str]]
    ) -> Iterator[tuple[int, str, list]]:
        """Yield (turn count, text, loss spans) for whole turns, flushing on reaching ``piece_chars``."""
        turns, spans, length, is_first = [], [], 0, True
        for role, text in messages:
            header = f"{TURN_START}{quote(role)}\n"
            body = escape(text)
            if role in self.trained_roles:
                start = length + len(header)
                spans.append(
                    (start, start + len(body) + self.trains_turn_end * len(TURN_END))
                )
            turns.append(f"{header}{body}{TURN_END}\n")
            length += len(turns[-1])
            if length >= self.piece_chars:
                yield len(turns), "".join(turns), spans
                turns, spans, length, is_first = [], [], 0, False
        if turns or is_first:
            yield len(turns), "".join(turns), spans


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert each row of ``conv_id``, ``turn``, ``role`` and ``text`` to a complete ``message`` event."""
    null_long = F.lit(None).cast("long")
    event_defaults = {"seq": null_long, "kind": F.lit("message"), "attempt": null_long}
    return turns.select("conv_id", "turn", "role", "text").withColumns(event_defaults)


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render events as rows of ``conv_id``, ``part``, ``piece``, ``n_turns``, ``text`` and ``loss_spans``.

    A typical conversation produces one row. A long one spans several, ordered by ``part`` and
    ``piece``. ``loss_spans`` are zero-based, end-exclusive code point offsets into the row's text.

    A null text or role is treated as empty and a null kind as ``message``; an unknown kind fails the job.
    Null turns (whose ``part`` is null) and sequence numbers sort last; null ids form one conversation.
    Ties are broken by kind (messages first), role and text. Identical events are deduplicated only if
    they have the same non-null sequence number. Other columns are ignored.
    """
    event_log = events.select(
        "conv_id",
        _part_index(turns_per_part).alias("part"),
        "turn",
        "seq",
        F.coalesce("kind", F.lit("message")).alias("kind"),
        "role",
        F.coalesce("text", F.lit("")).alias("text"),
        "attempt",
    )
    sort_keys = [F.asc_nulls_last(name) for name in Event._fields]
    sort_keys.insert(Event._fields.index("kind"), F.col("kind") != "message")

    def format_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, part_events in groupby(
            map(Event._make, rows), attrgetter("conv_id", "part")
        ):
            for piece_index, piece in enumerate(
                template.render(replay_events(part_events))
            ):
                yield *key, piece_index, *piece

    schema_ddl = (
        f"conv_id {event_log.schema['conv_id'].dataType.simpleString()}, part bigint, piece int, n_turns bigint, "
        "text string, loss_spans array<struct<start: bigint, end: bigint>>"
    )
    return map_rows(
        event_log.repartition("conv_id", "part").sortWithinPartitions(*sort_keys),
        format_parts,
        schema_ddl,
    )


def format_conversations_sorted(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Run ``format_conversations``, keeping each conversation's rows contiguous and sorted in one partition.

    Only multipart conversations are shuffled a second time.
    """
    events, part = events.select(
        [name for name in Event._fields if name != "part"]
    ), _part_index(turns_per_part)
    is_split = F.min(F.struct(part)) != F.max(F.struct(part))
    split_ids = (
        events.groupBy("conv_id").agg(is_split.alias("is_split")).filter("is_split")
    )
    split_ids = broadcast_if_small(materialize(split_ids))
    single_part, multipart = (
        format_conversations(
            join_null_safe(events, split_ids, ["conv_id"], how),
            template,
            turns_per_part,
        )
        for how in ("left_anti", "left_semi")
    )
    sort_keys = ["conv_id", F.asc_nulls_last("part"), "piece"]
    return single_part.unionByName(
        multipart.repartition("conv_id").sortWithinPartitions(*sort_keys)
    )


def _part_index(turns_per_part: int) -> Column:
    return F.floor(F.col("turn") / turns_per_part)
