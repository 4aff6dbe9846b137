"""Byte-level BPE encoding and decoding of whole texts.

The encoder never replays merges.  An Aho-Corasick automaton finds the longest vocabulary
entry at every position of a word; entries are taken from left to right while each neighbour
pair is one that merging would leave apart, and a dead end backs up to the next shorter
entry.  The result equals merging in rank order, in time linear in the word.  Words repeat,
so each is encoded once per Python worker.

The decoder holds all entries in one byte string with an offset table and gathers the bytes
of a whole text at once.

Token ids are kept as little-endian unsigned 32-bit integers in one binary value, the form
in which training shards are stored.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.words import for_python

#: Contractions, letters, digits, other signs (each with one space before), white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space before a visible character always begins a new piece.
_CUT = regex.compile(r"(?= \S)")
_BLANK_AFTER_SPACE = [" " + chr(c) for c in range(0x3001) if chr(c).isspace()]
_STOPS = ".,;:!?"
#: Words remembered by a Python worker before it starts afresh.
REMEMBERED = 250_000


def byte_of_sign() -> dict[str, int]:
    """Vocabulary files write bytes as visible characters: visible ones as themselves, the rest
    from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Codec:
    """Encoder and decoder for the tokenizer described by ``definition`` (JSON text)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, signs = spec["model"], byte_of_sign()
        if spec.get("normalizer") or spec["pre_tokenizer"]["type"] != "ByteLevel" \
                or spec["pre_tokenizer"]["add_prefix_space"] or model["type"] != "BPE":
            raise ValueError("only byte-level BPE without normalizer or prefix space is supported")
        entries = {bytes(map(signs.__getitem__, t)): i for t, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self._split = regex.compile("|".join(
            map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None

        self._length = {i: len(b) for b, i in entries.items()}
        self._shorter = {i: next((entries[b[:k]] for k in range(len(b) - 1, 0, -1) if b[:k] in entries), None)
                         for b, i in entries.items()}
        self._rank: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int, int]] = {}
        vocab = model["vocab"]
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b, whole = vocab[left], vocab[right], vocab[left + right]
            self._rank[a, b] = rank
            self._halves[whole] = (rank, a, b)
        self._entries = ahocorasick.Automaton()
        #: The longest entry that begins each path of the automaton.
        self._longest: dict[str, int] = {}
        for b, i in sorted(entries.items(), key=lambda e: len(e[0])):
            signs = b.decode("latin-1")
            self._entries.add_word(signs, i)
            self._longest[signs] = i
        for b in entries:
            signs = b.decode("latin-1")
            for k in range(1, len(signs)):
                self._longest.setdefault(signs[:k], self._longest[signs[:k - 1]] if k > 1 else -1)
        self._entries.make_automaton()
        self._width = max(map(len, entries))
        self._apart = Remembered(lambda pair: self._stay_apart(*pair))
        self._stops = {stop: self._encode_run(stop) for stop in _STOPS}

        by_id = {i: b for b, i in entries.items()} | {i: t.encode() for t, i in self.special.items()}
        pieces = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self._offsets = np.cumsum([0, *map(len, pieces)])
        self._bytes = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self._known = Remembered(self._encode_word)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves the boundary between two finished tokens.

        The merges that built both tokens are undone, latest first.  At each step the parts
        that then met at the boundary must not have had an earlier merge of their own; of
        equal merges the leftmost goes first.
        """
        until = len(self._rank) + 1
        while True:
            if self._rank.get((left, right), until) < until:
                return False
            a, b = self._halves.get(left), self._halves.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and a[0] > b[0]):
                until, left = a[0], a[2]
            else:
                until, right = b[0] + 1, b[1]

    def _encode_piece(self, piece: bytes) -> list[int]:
        signs, n = piece.decode("latin-1"), len(piece)
        width, depth, longest, length, apart = (
            self._width, self._entries.longest_prefix, self._longest, self._length, self._apart)
        out: list[int] = []
        dead: set[int] = set()
        at, last, token = 0, None, None
        while at < n:
            if token is None:
                ahead = signs[at:at + width]
                token = longest[ahead[:depth(ahead)]]
            end = at + length[token]
            if (last is None or apart[last, token]) and end not in dead:
                out.append(token)
                at, last, token = end, token, None
                continue
            token = self._shorter[token]
            if token is None:  # nothing fits here: take a shorter entry before
                dead.add(at)
                token = out.pop()
                at -= length[token]
                last = out[-1] if out else None
        return out

    def _encode_run(self, text: str) -> bytes:
        ids = [i for piece in PIECES.findall(text) for i in self._encode_piece(piece.encode())]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_word(self, word: str) -> bytes:
        """Ids of a space and ``word``, which holds no space."""
        if word[-1:] in self._stops and word[:-1].isalpha():
            return self._known[word[:-1]] + self._stops[word[-1]]
        return self._encode_run(" " + word)

    def _encode_plain(self, text: str) -> bytes:
        if text[-1:] == " " or any(blank in text for blank in _BLANK_AFTER_SPACE):
            first, *rest = _CUT.split(text)
            rest = [run[1:] for run in rest]
        else:
            first, *rest = text.split(" ")
        return self._encode_run(first) + b"".join(map(self._known.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        """Token ids of ``text``; special tokens written out in it become their ids."""
        if not self._split:
            return self._encode_plain(text)
        out, at = [], 0
        for m in self._split.finditer(text):
            out += [self._encode_plain(text[at:m.start()]), np.array([self.special[m[0]]], "<u4").tobytes()]
            at = m.end()
        return b"".join(out) + self._encode_plain(text[at:]) if out else self._encode_plain(text)

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become replacement characters."""
        tokens = np.frombuffer(ids, dtype="<u4")
        if not len(tokens):
            return ""
        begin = self._offsets[tokens]
        size = self._offsets[tokens + 1] - begin
        shift = begin - (np.cumsum(size) - size)
        at = np.repeat(shift, size) + np.arange(size.sum())
        return self._bytes[at].tobytes().decode("utf-8", "replace")


class Remembered(dict):
    """Values of a function by argument, forgotten all at once when there are too many."""

    def __init__(self, function):
        super().__init__()
        self._function = function

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value = self._function(key)
        return value


@lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    """The codec of a definition, built once per process."""
    return Codec(definition)


def read_definition(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


_ARROW = {T.BinaryType(): pa.binary(), T.StringType(): pa.string()}


def _with_columns(df: DataFrame, source: str, added: dict[str, T.DataType], definition: str, values) -> DataFrame:
    """``df`` with columns that ``values`` makes of a codec and the value of ``source``."""
    shared = df.sparkSession.sparkContext.broadcast(definition)
    fields = [f for f in df.schema.fields if f.name not in added]
    kept = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = codec(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100)
                at = part.schema.get_field_index
                made = zip(*(values(found, v) for v in part.column(at(source)).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(at(c)) for c in kept]
                    + [pa.array(column, _ARROW[kind]) for column, kind in zip(made, added.values())],
                    names=[*kept, *added])

    schema = T.StructType([*fields, *(T.StructField(n, k) for n, k in added.items())])
    return for_python(df).mapInArrow(run, schema)


def encode(df: DataFrame, definition: str, text: str = "text", name: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of its ``text`` column; a null text has none."""
    return _with_columns(df, text, {name: T.BinaryType()}, definition, lambda c, v: (c.encode(v or ""),))


def decode(df: DataFrame, definition: str, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """``df`` with the text of its ``ids`` column; null has the empty text."""
    return _with_columns(df, ids, {name: T.StringType()}, definition, lambda c, v: (c.decode(v or b""),))


def round_trip(df: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``df`` with ``token_ids`` of its texts and the texts ``decoded`` from them again."""

    def both(found: Codec, value: str | None) -> tuple[bytes, str]:
        ids = found.encode(value or "")
        return ids, found.decode(ids)

    return _with_columns(df, text, {"token_ids": T.BinaryType(), "decoded": T.StringType()}, definition, both)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return round_trip(docs, read_definition()).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
