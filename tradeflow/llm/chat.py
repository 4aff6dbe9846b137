"""Chat transcripts rebuilt from an event log and rendered for training.

A log holds events of many conversations: a message begins, text streams in as deltas, a user
edits a message, an answer is regenerated.  Events are dealt by conversation, sorted by
sequence and folded into the final messages, which are rendered with turn markers and the
places of the text that training should learn (assistant messages).

Markers inside a text are escaped by one more backslash after ``<``, which reading removes, so
every text comes back exactly and no text can imitate a marker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.groups import dealt

BEGIN, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|newline|>"
#: Events: ``start`` begins a message, ``delta`` appends to it, ``edit`` replaces its text and
#: ``regenerate`` empties it.
RENDERED = "conv_id long, formatted string, loss array<struct<start:long,end:long>>"
READ = "conv_id long, turns array<struct<role:string,text:string>>, learnt string, formatted_chars long"

_TURN = re.compile(re.escape(BEGIN) + r"(.*?)\n(.*?)" + re.escape(END) + r"\n", re.S)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(messages: list[tuple[str, str]]) -> tuple[str, list[dict]]:
    """The transcript of ``(role, text)`` messages and the places of assistant text in it."""
    out, loss, at = [], [], 0
    for role, text in messages:
        head, body = BEGIN + escape(role).replace("\n", NEWLINE) + "\n", escape(text)
        out += [head, body, END, "\n"]
        at += len(head)
        if role == "assistant":
            loss.append({"start": at, "end": at + len(body)})
        at += len(body) + len(END) + 1
    return "".join(out), loss


def parse(formatted: str) -> list[tuple[str, str]]:
    """The messages of a transcript."""
    return [(unescape(role.replace(NEWLINE, "\n")), unescape(text)) for role, text in _TURN.findall(formatted)]


def _fold(events: Iterator[tuple]) -> list[tuple[str, str]]:
    """Final messages, in the order in which they began.

    An event of a message that never began is ignored, and a message that begins twice
    starts afresh in its first place.
    """
    found: dict[int, tuple[str, list[str]]] = {}
    for event, message, role, text in events:
        if event == "start":
            found[message] = (role or "", [text or ""])
        elif message in found:
            parts = found[message][1]
            if event in ("edit", "regenerate"):
                parts.clear()
            parts.append(text or "")
    return [(role, "".join(parts)) for role, parts in found.values()]


def format_conversations(events: DataFrame) -> DataFrame:
    """One transcript per ``conv_id`` of ``events``.

    ``events`` has ``conv_id``, ``sequence``, ``event``, ``message``, ``role`` and ``text``;
    other columns are ignored.  Null roles and texts are empty.  A transcript is one value, so
    one task holds one conversation at a time.
    """
    names = ["event", "message", "role", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last, out = [], None, []

        def batch() -> pa.RecordBatch:
            columns = zip(*out)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (
                    pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))))],
                names=["conv_id", "formatted", "loss"])

        for rows in batches:
            for conv, *event in zip(*(rows.column(c).to_pylist() for c in ("conv_id", *names))):
                if held and conv != last:
                    out.append((last, *render(_fold(held))))
                    held = []
                held.append(event)
                last = conv
            if out:
                yield batch()
                out = []
        if held:
            out.append((last, *render(_fold(held))))
            yield batch()

    rows = events.select(F.col("conv_id").cast("long"), "sequence", *names)
    return dealt(rows, "conv_id", "sequence").mapInArrow(run, RENDERED)


def read_back(transcripts: DataFrame) -> DataFrame:
    """Messages and learnt text, taken from transcripts and their loss places alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts, losses = rows.column("formatted").to_pylist(), rows.column("loss").to_pylist()
            turns = [[{"role": r, "text": t} for r, t in parse(x)] for x in texts]
            learnt = ["".join(unescape(x[s["start"]:s["end"]]) for s in loss) for x, loss in zip(texts, losses)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("conv_id"),
                 pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                 pa.array(learnt, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["conv_id", "turns", "learnt", "formatted_chars"])

    return transcripts.select("conv_id", "formatted", "loss").mapInArrow(run, READ)


def transcript_digests(events: DataFrame) -> DataFrame:
    """Turns, digests and sizes of every conversation, read back from its transcript."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(format_conversations(events)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
