"""Build training text from the event log of a chat service.

The log is partitioned by conversation and sorted by sequence number. Each conversation's events are
replayed in a streaming pass to get its final messages, which are rendered with a loss mask. Long
conversations are split into *parts* by turn, so a task holds at most one part in memory.

Each event identifies its message by ``turn`` and ``message_id``, and has one of these kinds:

- ``message`` creates or resets the message with a role and text.
- ``delta`` appends its text, unless it belongs to a superseded ``attempt``.
- ``edit`` replaces the text.
- ``regenerate`` discards the text and starts a new ``attempt``.
- ``delete`` permanently deletes the message.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.llm.batches import map_rows
from windrow.llm.chat_template import parse, render, unescape

EVENT_SCHEMA = """
    conv_id BIGINT, seq BIGINT, turn BIGINT, message_id BIGINT,
    kind STRING, attempt INT, role STRING, text STRING
"""
RENDERED_SCHEMA = """
    conv_id BIGINT, part BIGINT, text STRING, loss_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>
"""
DIGEST_SCHEMA = """
    conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING,
    loss_chars BIGINT, loss_sha256 STRING, formatted_chars BIGINT
"""

_MAX_INT64 = 2**63 - 1


@dataclass
class _Message:
    turn: int
    first_seq: int
    role: str = ""
    attempt: int = 0
    pieces: list[str] = field(default_factory=list)
    is_deleted: bool = False

    def apply(self, kind: str, attempt: int, role: str | None, text: str) -> None:
        self.role = role or self.role
        if kind == "delete":
            self.is_deleted = True
        elif kind == "edit":
            self.pieces = [text]
        elif kind != "delta" or attempt > self.attempt:
            self.attempt, self.pieces = attempt, [text]
        elif attempt == self.attempt:
            self.pieces.append(text)


def format_conversations(events: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Return the rendered ``text`` and ``loss_spans`` for each ``part`` of each conversation.

    Concatenating the parts in order gives the full conversation. Spans are code point offsets into
    the part's text and cover exactly the assistant's text. Messages are ordered by turn, then by
    the ``seq`` of their first event, then by role and text.

    Events are deduplicated, and ties on ``seq`` are broken by the remaining columns. A null
    ``turn`` or ``seq`` sorts last, a null ``message_id`` or ``attempt`` defaults to 0, a null role
    or text is treated as empty, and null is a valid ``conv_id``. Unknown event kinds are skipped.
    If the first event of a message or attempt is missing, the next event starts it.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_INT64))
    valid_events = events.filter(
        F.col("kind").isin("message", "delta", "edit", "regenerate", "delete")
    )
    event_log = valid_events.select(
        F.col("conv_id").cast("long"),
        F.floor(turn.cast("decimal(19)") / turns_per_part).cast("long").alias("part"),
        F.coalesce("seq", F.lit(_MAX_INT64)).alias("seq"),
        turn.alias("turn"),
        F.coalesce("message_id", F.lit(0)).alias("message_id"),
        "kind",
        F.coalesce("attempt", F.lit(0)).alias("attempt"),
        "role",
        F.coalesce("text", F.lit("")).alias("text"),
    )

    def render_parts(rows: Iterable[tuple]) -> Iterator[tuple]:
        distinct_rows = (row for row, _ in groupby(rows))
        for part_key, part_events in groupby(distinct_rows, itemgetter(0, 1)):
            messages = {}
            for _, _, seq, turn, message_id, *event in part_events:
                messages.setdefault((turn, message_id), _Message(turn, seq)).apply(
                    *event
                )
            final_messages = sorted(
                (message.turn, message.first_seq, message.role, "".join(message.pieces))
                for message in messages.values()
                if not message.is_deleted
            )
            yield *part_key, *render(
                (role, text) for _, _, role, text in final_messages
            )

    sorted_events = event_log.repartition("conv_id", "part").sortWithinPartitions(
        *event_log.columns
    )
    return map_rows(sorted_events, render_parts, RENDERED_SCHEMA)


def digest_conversations(rendered: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums to validate rendered parts against the source.

    ``turns_sha256`` hashes the role, LF, text and LF of every turn. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. Hashing is sequential, so a single
    task processes all parts of a conversation, one at a time.
    """

    def compute_digests(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = n_chars = 0
            for _, _, text, spans in parts:
                n_chars += len(text)
                for role, content in parse(text):
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                for span in spans:
                    loss_text = unescape(text[span["start"] : span["end"]])
                    loss_hash.update(loss_text.encode())
                    loss_chars += len(loss_text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars

    parts = rendered.select("conv_id", "part", "text", "loss_spans")
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return map_rows(sorted_parts, compute_digests, DIGEST_SCHEMA)
