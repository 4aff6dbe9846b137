"""Personal data in whole texts: exact patterns, plus spans found by a conditional random field.

Patterns find e-mail addresses, IPv4 addresses, payment cards and international phone
numbers.  A linear-chain conditional random field over word shapes (length, and which sorts
of characters a word and its neighbours hold) adds what no pattern states, such as access
tokens and phone numbers written without a country code.  It is trained from a small labelled
table and decoded by Viterbi over all lines of a batch at once.  A span of the field that
touches a pattern's span is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.words import VISIBLE, for_python, text_blocks, text_bytes

#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "secret")
SPAN = "array<struct<kind:string,start:long,end:long,base:boolean>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Made-up sentences with marked spans: what the field learns from.
EXAMPLES = [
    f"{before} {value} {after}"
    for before, after in (
        ("the", "was sent"), ("call me at", "before noon."), ("und", "ist neu,"), ("", ""),
        ("la clave es", "de ayer."), ("It was 12 days, and", "then 3 more"), ('api_key =', "for the 2nd host"))
    for value in (
        '[secret "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"]', "[secret 'b1946ac92492d2347c6235b4d2611184aa01ff93']",
        "[secret ghp_16C7e42F292c6912E7710c838347Ae178B4a]", '[secret "e3b0c44298fc1c149afbf4c8996fb92427ae41e4"]',
        "[phone (555) 555-0142]", "[phone 555-555-0199]", "[email ann.lee@mail.example]", "[ip 192.0.2.17]",
        "[card 4111111111111111]", "[phone +1 (555) 555-0123]", "house", "Strasse", "1999", "12,500", "3.5%",
        "THE!! END!!", "word&&& other###", "a | b |", "unbelievablelongwordwithoutanydigits", "(see below)",
        "https://www.example.com/en/825?page=2", "version 3.", '"quoted words"', "2024-05-17", "10:45:00",
        "Donaudampfschifffahrtsgesellschaft", "item42", "$1,299.00", "1234", "20240517", "élève***",
        *("internationalisationsverfahren"[:n] for n in range(5, 30, 3)),
        *("Überraschungenwürdigkeitserklär."[-n:] for n in range(6, 32, 4)))
]

_LABELS = ("", *KINDS)
_AROUND = b"\"'[]{}<>,;:.!?#&$%*|="
_SORTS = [  # one flag each: which sorts of characters a word holds
    "abcdefABCDEF", "ghijklmnopqrstuvwxyzGHIJKLMNOPQRSTUVWXYZ", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
    "@", ".", "\"'", "+()", "-", "/=?&%#:,$!|"]
_FLAGS = np.array([sum(1 << k for k, sort in enumerate(_SORTS) if b < 128 and chr(b) in sort)
                   | (2 if b > 127 else 0) for b in range(256)], dtype=np.uint16)
_LENGTHS = np.array([2, 4, 8, 12, 16, 24, 32])
_SHAPES = (len(_LENGTHS) + 1) << len(_SORTS)


def _words(data: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last byte of every word, its shape, and which words begin a line."""
    n = len(data)
    edge = np.zeros(n + 1, dtype=bool)
    edge[off] = True
    word = VISIBLE[data]
    begin = np.flatnonzero(word & np.concatenate([[True], ~word[:-1]]) | word & edge[:-1])
    end = np.flatnonzero(word & (np.concatenate([~word[1:], [True]]) | edge[1:])) + 1
    if not len(begin):
        return begin, end, begin, begin
    flags = np.bitwise_or.reduceat(np.where(word, _FLAGS[data], np.uint16(0)), begin)
    shape = (np.searchsorted(_LENGTHS, end - begin, side="right") << len(_SORTS)) + flags
    lines = np.cumsum((data == 10) | edge[:-1])[begin]
    return begin, end, shape, np.flatnonzero(np.concatenate([[True], lines[1:] != lines[:-1]]))


def _features() -> np.ndarray:
    """Every shape as a row of features: flags, lengths, and their pairs with the length."""
    shape = np.arange(_SHAPES)
    flags = (shape[:, None] >> np.arange(len(_SORTS))) & 1
    length = (shape[:, None] >> len(_SORTS)) == np.arange(len(_LENGTHS) + 1)
    digits = length & (flags[:, 3:4] == 1)
    return np.hstack([flags, length, digits, digits & (flags[:, :1] | flags[:, 1:2] == 1)]).astype(np.float32)


class Field:
    """Scores of a linear-chain conditional random field, by word shape."""

    def __init__(self, here: np.ndarray, before: np.ndarray, after: np.ndarray, moves: np.ndarray):
        self.here, self.before, self.after, self.moves = here, before, after, moves

    def emissions(self, shape: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Score of each label for each word, from its own shape and those beside it."""
        out = self.here[shape]
        left, right = self.before[shape[:-1]], self.after[shape[1:]]
        inner = first[1:] - 1  # words whose next word is on another line
        left[inner] = 0
        right[inner] = 0
        out[1:] += left
        out[:-1] += right
        return out

    def decode(self, shape: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The best labels of all lines; ``first`` has each line's first word."""
        scores = self.emissions(shape, first)
        size = np.diff(np.append(first, len(shape)))
        order = np.argsort(-size, kind="stable")
        first, size = first[order], size[order]
        active = np.searchsorted(-size, -np.arange(size[0]), side="left")  # lines longer than t
        best, back = scores[first], np.zeros(scores.shape, dtype=np.int8)
        labels = np.zeros(len(shape), dtype=np.int8)
        for t in range(1, size[0]):
            n, at = active[t], first[:active[t]] + t
            top, choice = best[:n, :1] + self.moves[0], np.zeros((n, len(_LABELS)), dtype=np.int8)
            for k in range(1, len(_LABELS)):
                other = best[:n, k:k + 1] + self.moves[k]
                better = other > top
                choice[better] = k
                np.maximum(top, other, out=top)
            back[at] = choice
            best[:n] = top + scores[at]
        labels[first + size - 1] = best.argmax(axis=1)
        for t in range(size[0] - 1, 0, -1):
            at = first[:active[t]] + t
            labels[at - 1] = back[at, labels[at]]
        return labels


def _labelled(examples: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shapes, labels and line starts of sentences with spans marked ``[kind text]``."""
    texts, labels = [], []
    for example in examples:
        words = []
        for kind, marked, plain in re.findall(r"\[(\w+) ([^\]]*)\]|(\S+)", example):
            part = (marked or plain).split()
            words += part
            labels += [_LABELS.index(kind)] * len(part)
        texts.append(" ".join(words))
    _, _, shape, first = _words(*text_bytes(pa.array(texts)))
    return shape, np.array(labels), first


@lru_cache(maxsize=2)
def train(examples: tuple[str, ...] = tuple(EXAMPLES), steps: int = 150) -> Field:
    """Fit the field to labelled sentences: gradient ascent on the conditional likelihood."""
    shape, labels, first = _labelled(list(examples))
    size = np.diff(np.append(first, len(shape)))
    lines, longest, k = len(first), size.max(), len(_LABELS)
    at = np.minimum(first[:, None] + np.arange(longest), len(shape) - 1)
    inside = np.arange(longest) < size[:, None]
    features = _features()
    own = features[shape[at]] * inside[..., None]
    edge = np.zeros((lines, 1, own.shape[2]), dtype=np.float32)
    x = np.concatenate([own, np.concatenate([edge, own[:, :-1]], 1), np.concatenate([own[:, 1:], edge], 1)], axis=2)
    x = x * inside[..., None]
    flat = x.reshape(-1, x.shape[2]).astype(float)
    truth = np.eye(k)[labels[at]] * inside[..., None]
    moved = np.einsum("ntj,ntk->jk", truth[:, :-1], truth[:, 1:])
    weights, moves = np.zeros((x.shape[2], k)), np.zeros((k, k))
    speed = [np.zeros_like(weights), np.zeros_like(moves)]
    for _ in range(steps):
        e = (flat @ weights).reshape(lines, longest, k)
        forward, backward = np.zeros((lines, longest, k)), np.zeros((lines, longest, k))
        forward[:, 0] = e[:, 0]
        for t in range(1, longest):
            step = np.logaddexp.reduce(forward[:, t - 1, :, None] + moves, axis=1) + e[:, t]
            forward[:, t] = np.where(inside[:, t, None], step, forward[:, t - 1])
        total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None]
        pairs = np.zeros((k, k))
        for t in range(longest - 2, -1, -1):
            ahead = (e[:, t + 1] + backward[:, t + 1])[:, None, :] + moves
            backward[:, t] = np.where(inside[:, t + 1, None], np.logaddexp.reduce(ahead, axis=2), 0)
            pairs += (np.exp(forward[:, t, :, None] + ahead - total[..., None]) * inside[:, t + 1, None, None]).sum(0)
        likely = np.exp(forward + backward - total[..., None]) * inside[..., None]
        slopes = [flat.T @ (truth - likely).reshape(-1, k) - 0.05 * weights, moved - pairs - 0.05 * moves]
        for value, rate, slope in zip((weights, moves), speed, slopes):
            rate += slope ** 2
            value += 0.5 * slope / np.sqrt(rate + 1e-6)
    here, before, after = np.split(weights, 3)
    return Field(*[(features @ w).astype(np.float32) for w in (here, before, after)], moves.astype(np.float32))


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if c.isdigit()]


def _luhn(digits: list[int]) -> bool:
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost non-overlapping matches of each kind's pattern that pass its check."""
    out, free = [], 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        begin = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        free = domain.end() if domain else at + 1
        if domain:
            out.append(("email", begin, free))
        at = text.find("@", free)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if 12 <= m.end() - m.start() < 40 and 12 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return out


def _field_spans(texts: pa.Array, field: Field) -> dict[int, list[tuple[str, int, int]]]:
    """Spans of words with one label, without the punctuation around them, by row."""
    data, off = text_bytes(texts)
    begin, end, shape, first = _words(data, off)
    if not len(begin):
        return {}
    labels = field.decode(shape, first)
    line = np.zeros(len(labels), dtype=bool)
    line[first] = True
    starts = np.flatnonzero((labels > 0) & (line | (labels != np.concatenate([[0], labels[:-1]]))))
    point = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    out: dict[int, list[tuple[str, int, int]]] = {}
    for k in starts.tolist():
        last = k
        while last + 1 < len(labels) and labels[last + 1] == labels[k] and not line[last + 1]:
            last += 1
        a, b = int(begin[k]), int(end[last])
        raw = data[a:b].tobytes()
        a += len(raw) - len(raw.lstrip(_AROUND))
        b -= len(raw) - len(raw.rstrip(_AROUND))
        row = int(np.searchsorted(off, a, side="right")) - 1
        if a < b:
            out.setdefault(row, []).append(
                (_LABELS[labels[k]], int(point[a] - point[off[row]]), int(point[b] - point[off[row]])))
    return out


def spans(texts: pa.Array, field: Field) -> Iterator[list[dict]]:
    """All spans of each text by start, then kind."""
    added = _field_spans(texts, field)
    for row, text in enumerate(texts.to_pylist()):
        base = pattern_spans(text or "")
        extra = [s for s in added.get(row, ()) if all(s[2] <= b or e <= s[1] for _, b, e in base)]
        found = [(*s, True) for s in base] + [(*s, False) for s in extra]
        found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
        yield [dict(zip(("kind", "start", "end", "base"), s)) for s in found]


def _mask(text: str | None, found: list[dict]) -> str | None:
    out, at = [], 0
    for s in found:
        if s["end"] > at:
            out += [text[at:max(at, s["start"])], f"<{s['kind'].upper()}>" if s["start"] >= at else ""]
            at = s["end"]
    return "".join(out) + text[at:] if out else text


def _apply(docs: DataFrame, schema: T.StructType, make) -> DataFrame:
    field = train()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for big in batches for b in text_blocks(big)):
            texts = batch.column(batch.schema.get_field_index("text"))
            yield make(batch, texts, list(spans(texts, field)))

    return for_python(docs).mapInArrow(run, schema)


def find_personal_data(docs: DataFrame, name: str = "spans") -> DataFrame:
    """``docs`` with the spans of personal data in ``text`` (code points, end exclusive).

    Null and empty texts have none.  ``base`` tells pattern matches from added spans.
    """
    docs = docs.select(*[c for c in docs.columns if c != name])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))

    def make(batch: pa.RecordBatch, texts: pa.Array, found: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=[*batch.schema.names, name])

    return _apply(docs, T.StructType([*docs.schema.fields, T.StructField(name, T._parse_datatype_string(SPAN))]), make)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, such as ``<EMAIL>``."""

    def make(batch: pa.RecordBatch, texts: pa.Array, found: list) -> pa.RecordBatch:
        at = batch.schema.get_field_index("text")
        return batch.set_column(at, "text", pa.array(map(_mask, texts.to_pylist(), found), pa.string()))

    return _apply(docs, docs.schema, make)


def _joined(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "spans")
    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))
