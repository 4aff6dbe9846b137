"""Packing documents into training sequences of equal length with little padding.

Overlong documents are first cut into full windows.  Best-fit decreasing then takes the pieces
from the longest down and puts each into the open window that it fills most tightly; a segment
tree indexed by remaining capacity finds that window.

Pieces of one length are interchangeable, so the windows are planned from the number of pieces
of each length alone: at most one count per length, however large the corpus, and still the
packing that going through all pieces one by one would give.  The plan says which ranks of a
length go where; ranks are given out by every task for itself and shifted by the counts of the
tasks before it, so the token ids are never shuffled by length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.staging import Staging
from tradeflow.llm.vocabularies import WordVocabulary, read_vocabulary, vocabulary
from tradeflow.llm.words import for_python

#: Tokens per sequence, and the token that ends every document.
SIZE, END = 2048, 1
PIECES = "doc_id long, start long, length long, doc_tokens long, nth long, token_ids binary"
RUNS = "length long, first long, last long, window long, per_window long, begin long"


class OpenWindows:
    """Windows with room left, found by the least capacity that suffices.

    The leaves of the segment tree are capacities; an inner node tells whether any window is open
    below it.  Windows of equal capacity are held as ranges of consecutive window numbers.
    """

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._open = [False] * (2 * self._leaves)
        self._ranges: dict[int, list[tuple[int, int]]] = {}

    def _mark(self, capacity: int) -> None:
        node = capacity + self._leaves
        self._open[node] = bool(self._ranges.get(capacity))
        while node > 1:
            node //= 2
            self._open[node] = self._open[2 * node] or self._open[2 * node + 1]

    def add(self, capacity: int, first: int, count: int) -> None:
        """Open ``count`` windows from number ``first`` on, each with ``capacity`` tokens of room."""
        if capacity and count:
            self._ranges.setdefault(capacity, []).append((first, count))
            self._mark(capacity)

    def take(self, capacity: int) -> tuple[int, int]:
        found = self._ranges[capacity].pop()
        self._mark(capacity)
        return found

    def tightest(self, length: int) -> int | None:
        """The smallest capacity of at least ``length`` with an open window."""
        node = length + self._leaves
        while not self._open[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._open[2 * node] else 2 * node + 1
        return node - self._leaves


def plan(counts: dict[int, int], size: int = SIZE) -> list[tuple[int, int, int, int, int, int]]:
    """Where best-fit decreasing puts ``counts[length]`` pieces of each length: ``RUNS`` rows.

    The pieces of a length with ranks from ``first`` to before ``last`` fill consecutive windows
    from ``window`` on, ``per_window`` in each, from token ``begin`` on.
    """
    runs, windows, fresh = [], OpenWindows(size), 0
    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        while rank < end:
            capacity = windows.tightest(length)
            if capacity is None:
                capacity, first = size, fresh
                count = -(-(end - rank) // (size // length))
                fresh += count
            else:
                first, count = windows.take(capacity)
            fit = capacity // length
            full, part = divmod(min(end - rank, count * fit), fit)
            runs.append((length, rank, rank + full * fit + part, first, fit, size - capacity))
            rank += full * fit + part
            windows.add(capacity - fit * length, first, full)
            windows.add(capacity - part * length, first + full, int(part > 0))
            windows.add(capacity, first + full + (part > 0), count - full - (part > 0))
    return runs


def cut(docs: DataFrame, definition: bytes, size: int = SIZE, end: int = END) -> DataFrame:
    """The token ids of every document and an end token, in pieces of at most ``size``.

    ``nth`` counts a task's pieces of each length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, last = vocabulary(WordVocabulary, shared.value), np.array([end], "<u4").tobytes()
        seen = np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                rows = []
                for doc, text in zip(*(c.to_pylist() for c in batch.slice(start, 100).columns)):
                    ids = coder.encode(text or "") + last
                    for at in range(0, len(ids), 4 * size):
                        piece = ids[at:at + 4 * size]
                        length = len(piece) // 4
                        rows.append((doc, at // 4, length, len(ids) // 4, int(seen[length]), piece))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), [*[pa.int64()] * 5, pa.binary()])],
                    names=["doc_id", "start", "length", "doc_tokens", "nth", "token_ids"])

    return (for_python(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)
            .withColumn("task", F.spark_partition_id()))


def pack(docs: DataFrame, definition: bytes, size: int = SIZE, end: int = END) -> DataFrame:
    """Pieces of all ``docs`` (``doc_id``, ``text``) with their place in a sequence.

    Returns ``doc_id``, ``start`` (the document's tokens before the piece), ``length``,
    ``doc_tokens``, ``token_ids``, ``sequence_id`` and ``offset``.  Every document ends with the
    token ``end``, so a null or empty text is one piece of one token.  Ids may be null or repeat;
    other columns are ignored; an empty table has no pieces.
    """
    spark, staging = docs.sparkSession, Staging(docs.sparkSession, "packing")
    pieces = staging.keep(cut(docs, definition, size, end), "pieces")
    counts = staging.keep(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")), "counts")
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = F.broadcast(spark.createDataFrame(plan(totals, size), RUNS))  # bounded by the square of ``size``
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # The runs that a task's pieces of a length fall into; mostly one, and written down so that the join
    # with the pieces goes by its true size.
    places = staging.keep(before.join(runs, "length").where("before < last and before + n > first")
                          .select("task", "length", "before", "first", "last", "window", "per_window", "begin"), "places")
    rank = F.col("before") + F.col("nth")
    place = rank - F.col("first")
    return (pieces.join(places, ["task", "length"]).where((rank >= F.col("first")) & (rank < F.col("last")))
            .select("doc_id", "start", "length", "doc_tokens", "token_ids",
                    (F.col("window") + F.floor(place / F.col("per_window"))).alias("sequence_id"),
                    (F.col("begin") + place % F.col("per_window") * F.col("length")).alias("offset")))


def sequences(pieces: DataFrame, size: int = SIZE, pad: int = 0) -> DataFrame:
    """``sequence_id``, ``token_ids`` and ``used`` tokens of each sequence of packed ``pieces``.

    Sequences are filled up to ``size`` with ``pad``, but for those whose length is a power of two:
    they keep it, as training steps are compiled for such lengths as well.
    """
    joined = F.aggregate(F.sort_array(F.collect_list(F.struct("offset", "token_ids"))),
                         F.lit(b""), lambda ids, piece: F.concat(ids, piece["token_ids"]))
    whole = F.lit(np.full(size, pad, "<u4").tobytes())
    rest = F.when(F.bit_count("used") == 1, F.lit(b"")).otherwise(
        F.substring(whole, F.lit(1), ((size - F.col("used")) * 4).cast("int")))
    return (pieces.groupBy("sequence_id").agg(joined.alias("ids"), F.sum("length").alias("used"))
            .select("sequence_id", F.concat("ids", rest).alias("token_ids"), "used"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of ``documents``, packed into sequences of 2,048 tokens, with a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(docs, read_vocabulary("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
