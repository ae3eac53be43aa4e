"""Training texts from the event logs of chats.

A log tells how each message came about: pieces of it as they were streamed, later
edits, and answers that were begun anew.  Events are partitioned by conversation and
sorted by message and sequence, folded into the final messages and rendered, in one
pass that holds one message and one stretch of the rendered text at a time.

Messages are rendered as ``<turn>role<text>message</turn>``.  A backslash goes behind the
``<`` of anything in a role or message that looks like such a mark, or like one that has
been escaped before, so every text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of events: text added to a message, text put in place of all there is, and a new start from nothing.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"
TURN, TEXT, END = "<turn>", "<text>", "</turn>\n"
#: Who speaks the texts that a model learns to produce.
LEARNED_ROLE = "assistant"
#: A conversation with a longer rendered text (in characters) is continued in further parts.
PART_CHARS = 1 << 24

_MARK = re.compile(r"<(\\*)(turn>|text>|/turn>)")
_ESCAPED = re.compile(r"<\\(\\*)(turn>|text>|/turn>)")
_TURN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return _MARK.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1\2", text)


def fold(events: Iterable[tuple]) -> Iterator[tuple]:
    """``(conversation, role, text)`` of each message, from its events ``(conversation, message, kind, role, text)`` in order.

    The last role that an event names is the message's.
    """
    current, role, pieces = None, "", []
    for conversation, message, kind, named, text in events:
        if current != (conversation, message):
            if current is not None:
                yield current[0], role, "".join(pieces)
            current, role, pieces = (conversation, message), "", []
        if kind != DELTA:
            pieces.clear()
        role = role if named is None else named
        pieces.append(text or "")
    if current is not None:
        yield current[0], role, "".join(pieces)


def render(messages: Iterable[tuple], part_chars: int = PART_CHARS) -> Iterator[tuple]:
    """``(conversation, part, text, learned)`` from messages in order; ``learned`` lists where the texts to learn stand."""
    current, part, pieces, at, learned = None, 0, [], 0, []
    for conversation, role, text in messages:
        if pieces and (conversation != current or at >= part_chars):
            yield current, part, "".join(pieces), learned
            part, pieces, at, learned = part + 1, [], 0, []
        if conversation != current:
            current, part = conversation, 0
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE:
            learned.append({"start": at + len(head), "end": at + len(head) + len(body)})
        pieces += [head, body, END]
        at += len(head) + len(body) + len(END)
    if pieces:
        yield current, part, "".join(pieces), learned


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a rendered text."""
    return ((unescape(role), unescape(body)) for role, body in _TURN.findall(text))


def _once(events: Iterable[tuple]) -> Iterator[tuple]:
    """Events without repeats of the one before, and without their sequence."""
    last = None
    for event in events:
        if event != last:
            yield (*event[:2], *event[3:])
        last = event


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows with a text in third place, in batches of bounded length and size."""
    held, size = [], 0
    for row in rows:
        if held and (len(held) >= 4096 or size + len(row[2]) > PART_CHARS):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
        held.append(row)
        size += len(row[2])
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def format_chats(events: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """``conv_id, part, text, learned`` from ``conv_id, message, seq, kind, role, text``: each conversation rendered for training.

    Messages come in the order of their number, each folded from its events in the
    order of ``seq``.  ``learned`` holds the spans of the assistant's texts, in code
    points.  There is one part, 0, unless the text is longer than ``part_chars``; parts are cut
    between turns and follow each other in the result.  Null texts and roles are empty.
    Messages without a number come last, as one.  Events of equal ``seq`` go by kind, role and text, and an
    event that was logged twice, equal in all six columns, counts once.  Events without a conversation form one of
    their own.  Other columns are not read, and an empty log gives an empty result.
    """
    names = ["conv_id", "message", "seq", "kind", "role", "text"]
    learned = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()), ("learned", learned)])

    def run(batches):
        rows = (row for b in batches for row in zip(*(b.column(i).to_pylist() for i in range(len(names)))))
        yield from _batches(render(fold(_once(rows)), part_chars), schema)

    log = events.select(F.col("conv_id").cast("long"), *names[1:]).repartition("conv_id")
    log = log.sortWithinPartitions("conv_id", F.asc_nulls_last("message"), *names[2:])
    return log.mapInArrow(run, "conv_id long, part int, text string, learned array<struct<start:bigint,end:bigint>>")


def chat_digests(events: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Format all chats of a log, read the result back and return its digests, one row for each conversation.

    ``n_turns`` and ``turns_sha256`` tell which turns were read (role, line break, text, line
    break each), ``loss_chars`` and ``loss_sha256`` which text a model would learn, both without
    escapes, and ``formatted_chars`` how long the rendered text is.
    """

    def run(batches):
        current, state = None, None
        for batch in batches:
            out = []
            for conversation, part, text, learned in zip(*(c.to_pylist() for c in batch.columns)):
                if part == 0:
                    out += [_digest_row(current, state)] if state else []
                    current, state = conversation, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, body in read_turns(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{body}\n".encode())
                for span in learned:
                    body = unescape(text[span["start"] : span["end"]])
                    state[2] += len(body)
                    state[3].update(body.encode())
                state[4] += len(text)
            yield pa.RecordBatch.from_pylist(out, _DIGESTS)
        if state:
            yield pa.RecordBatch.from_pylist([_digest_row(current, state)], _DIGESTS)

    # The parts of a conversation stay together and in order, as nothing stands between the two steps.
    return format_chats(events, part_chars).mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


_DIGESTS = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


def _digest_row(conversation: int | None, state: list) -> dict:
    return dict(zip(_DIGESTS.names, [conversation, *(x if isinstance(x, int) else x.hexdigest() for x in state)]))
