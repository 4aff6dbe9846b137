"""Alignment of two tokenizers over the same texts.

Both token sequences of a text cover the same bytes.  Where a token that begins with a space
starts in both at one byte, the text is cut: between such anchors lie short windows of token ids,
mostly single words, which repeat all over a corpus.  Within a window the tokens fall into the
smallest groups that end together, and every token is linked with those of the other side whose
bytes it shares.  In a block of documents each distinct window is aligned once and remembered by
its ids.

How often two tokens are linked in the whole corpus is counted block by block.  A block then gets
the counts of its own pairs back, so no pair, however common, gathers the documents that hold it in
one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.groups import dealt
from tradeflow.llm.staging import Staging
from tradeflow.llm.vocabularies import ByteVocabulary, PieceVocabulary, read_vocabulary, vocabulary
from tradeflow.llm.words import for_python, mix, text_blocks

#: UTF-8 bytes of text per block of documents.
BLOCK = 8 << 20
TOKENS = ("block long, doc_id long, n_a long, n_b long, codes array<int>, a array<int>, b array<int>, "
          "size_a array<int>, size_b array<int>, pairs array<long>, counts array<long>")
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups string")


class Windows(NamedTuple):
    """Token ids of both sides, one window after the other, and how many each window has."""

    a: np.ndarray
    b: np.ndarray
    size_a: np.ndarray
    size_b: np.ndarray

    def distinct(self) -> tuple[Windows, np.ndarray]:
        """Each window with ids of its own once, and the number of every window among them."""
        for seed in count(1):
            hashes = _hashes(self.a, self.size_a, 2 * seed) + _hashes(self.b, self.size_b, 2 * seed + 1)
            _, first, codes = np.unique(hashes, return_index=True, return_inverse=True)
            if all(np.array_equal(size[first][codes], size) and np.array_equal(ids[_spread(size, first[codes])], ids)
                   for ids, size in ((self.a, self.size_a), (self.b, self.size_b))):
                return Windows(self.a[_spread(self.size_a, first)], self.b[_spread(self.size_b, first)],
                               self.size_a[first], self.size_b[first]), codes


def _spread(sizes: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Where the tokens of ``windows`` stand, one window after the other."""
    taken = sizes[windows]
    before = np.cumsum(sizes) - sizes
    return np.repeat(before[windows] - (np.cumsum(taken) - taken), taken) + np.arange(taken.sum())


def _hashes(ids: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """One hash of the ids of each window, in their order."""
    first = np.cumsum(sizes) - sizes
    within = (np.arange(len(ids)) - np.repeat(first, sizes)).astype(np.uint64)
    return np.add.reduceat(mix(ids.astype(np.uint64) + (within << np.uint64(32)) + np.uint64(seed << 56)), first)


class Aligner:
    """Windows, groups and links of token ids from two vocabularies."""

    def __init__(self, a: list[bytes], b: list[bytes]):
        """``a`` and ``b`` hold the bytes of each token id."""
        self._entries = b
        self._bytes = [np.array([len(e) for e in side]) for side in (a, b)]
        self._spaced = [np.array([e[:1] == b" " for e in side]) for side in (a, b)]

    def spells(self, ids: np.ndarray, data: bytes) -> bool:
        """Whether the tokens ``ids`` of the second side spell ``data``."""
        return b"".join(map(self._entries.__getitem__, ids.tolist())) == data

    def windows(self, a: np.ndarray, b: np.ndarray) -> Windows:
        """The ids of texts, cut before tokens that begin with a space at one byte on both sides."""
        starts = [np.cumsum(size[ids]) - size[ids] for size, ids in zip(self._bytes, (a, b))]
        at_a, at_b = (np.flatnonzero(spaced[ids]) for spaced, ids in zip(self._spaced, (a, b)))
        own, other = starts[0][at_a], starts[1][at_b]
        near = np.minimum(np.searchsorted(other, own), len(other) - 1)
        shared = other[near] == own
        return Windows(a, b, np.diff(at_a[shared], append=len(a)), np.diff(at_b[near[shared]], append=len(b)))

    def align(self, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All links as ``pair_code``, the window of each, and the group of every token of both sides.

        Between two neighbouring token ends, of either side, lie the bytes that one pair of tokens shares.
        """
        end_a, end_b = np.cumsum(self._bytes[0][windows.a]), np.cumsum(self._bytes[1][windows.b])
        ends = np.union1d(end_a, end_b)
        i, j = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
        whole = ends[(end_a[i] == ends) & (end_b[j] == ends)]
        window = np.repeat(np.arange(len(windows.size_a)), windows.size_a)[i]
        return pair_code(windows.a[i], windows.b[j]), window, np.searchsorted(whole, end_a), np.searchsorted(whole, end_b)


def pair_code(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Both ids of a link in one integer, the second one in the upper half."""
    return b.astype(np.int64) << 32 | a


def _group_texts(windows: Windows, group_a: np.ndarray, group_b: np.ndarray, signs: list[str]) -> list[str]:
    """The groups of each window as ``a1,a2|b1;a3|b2,b3``; ``signs`` has every id with ``,``, ``|`` and ``;``."""
    last_a, last_b = (np.diff(g, append=-1) != 0 for g in (group_a, group_b))
    parts = np.empty(len(group_a) + len(group_b), dtype=np.int64)
    parts[np.arange(len(group_a)) + np.searchsorted(group_b, group_a)] = 3 * windows.a.astype(np.int64) + last_a
    parts[np.arange(len(group_b)) + np.searchsorted(group_a, group_b, side="right")] = 3 * windows.b.astype(np.int64) + 2 * last_b
    parts = list(map(signs.__getitem__, parts.tolist()))
    ends = np.cumsum(windows.size_a + windows.size_b).tolist()
    return ["".join(parts[i:j])[:-1] for i, j in zip([0, *ends], ends)]


def _rows(columns: dict[str, object], n: int) -> pa.RecordBatch:
    """``n`` rows of ``TOKENS`` with the given columns; the others are null."""
    kinds = {"int": pa.int32(), "long": pa.int64()}
    arrays, names = [], []
    for name, kind in (f.split() for f in TOKENS.split(", ")):
        kind = pa.list_(kinds[kind[6:-1]]) if kind.startswith("array") else kinds[kind]
        arrays.append(pa.array(columns[name], kind) if name in columns else pa.nulls(n, kind))
        names.append(name)
    return pa.RecordBatch.from_arrays(arrays, names=names)


def tokens(docs: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """The windows of every text by number; after each block a row with its distinct windows and their links.

    Texts that the second side's tokens do not spell out have no windows; byte-level tokens always do.
    """
    shared = docs.sparkSession.sparkContext.broadcast((first, second))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = vocabulary(ByteVocabulary, shared.value[0]), vocabulary(PieceVocabulary, shared.value[1])
        aligner, none = Aligner(*(c.entries for c in coders)), np.zeros(0, np.int32)
        block, held, docs, ids_a, ids_b = TaskContext.get().partitionId() << 32, 0, [], [], []

        def finished() -> Iterator[pa.RecordBatch]:
            n_a, n_b = (np.array([len(x) for x in ids]) for ids in (ids_a, ids_b))
            codes, ends = none, np.zeros(len(docs), dtype=np.int64)
            if n_a.any():
                windows = aligner.windows(np.concatenate(ids_a), np.concatenate(ids_b))
                ends = np.searchsorted(np.cumsum(windows.size_a), np.cumsum(n_a), side="right")
                windows, codes = windows.distinct()
                pairs, window, _, _ = aligner.align(windows)
                found, at = np.unique(pairs, return_inverse=True)
                counts = np.bincount(at, weights=np.bincount(codes)[window]).astype(np.int64)  # exact below 2^53
                yield _rows({"block": [block], "a": [windows.a], "b": [windows.b], "size_a": [windows.size_a],
                             "size_b": [windows.size_b], "pairs": [found], "counts": [counts]}, 1)
            for k in range(0, len(docs), 200):
                some = range(k, min(k + 200, len(docs)))
                yield _rows({"block": [block] * len(some), "doc_id": docs[k:k + 200], "n_a": n_a[k:k + 200], "n_b": n_b[k:k + 200],
                             "codes": [codes[ends[d - 1] if d else 0:ends[d]] for d in some]}, len(some))

        for batch in (part for big in batches for part in text_blocks(big)):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for text, a, b in zip(texts, *(c.encode(texts) for c in coders)):
                data = b" " + text.encode()
                spelt = text and aligner.spells(b, data)
                ids_a.append(a if spelt else none)
                ids_b.append(b if spelt else none)
                held += len(data)
            docs += batch.column(0).to_pylist()
            if held >= BLOCK:
                yield from finished()
                block, held, docs, ids_a, ids_b = block + 1, 0, [], [], []
        if docs:
            yield from finished()

    return for_python(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, TOKENS)


def link_counts(tokenised: DataFrame) -> DataFrame:
    """``pair``, ``count`` over the corpus, and whether no other pair of its second id counts more."""
    parts = tokenised.where("pairs is not null").select(F.explode(F.arrays_zip("pairs", "counts")).alias("p"))
    counts = parts.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.counts").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.select("pair", "count", (F.col("count") == most).alias("best"))


def _judged(rows: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """The alignment of each document, from rows that come block by block: counts of links, windows, documents."""
    shared = rows.sparkSession.sparkContext.broadcast((first, second))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = [vocabulary(k, v).entries for k, v in zip((ByteVocabulary, PieceVocabulary), shared.value)]
        aligner, signs = Aligner(*entries), [f"{i}{sign}" for i in range(max(map(len, entries))) for sign in ",|;"]
        links, texts, figures = None, [], np.zeros((0, 4), dtype=np.int64)

        def judged(row: dict[str, np.ndarray], links: pa.StructArray) -> tuple[list[str], np.ndarray]:
            windows = Windows(row["a"], row["b"], row["size_a"], row["size_b"])
            pairs, window, group_a, group_b = aligner.align(windows)
            pair, counts, best = (f.to_numpy(zero_copy_only=False) for f in links.flatten())
            order = np.argsort(pair)
            at = order[np.searchsorted(pair, pairs, sorter=order)]
            n, ends = len(windows.size_a), np.cumsum(windows.size_a) - 1
            totals = np.concatenate([[0], np.cumsum(counts[at])])
            begin = np.searchsorted(window, np.arange(n + 1))
            return _group_texts(windows, group_a, group_b, signs), np.stack([
                np.diff(group_a[ends], prepend=-1), np.diff(begin), np.bincount(window[best[at]], minlength=n),
                np.diff(totals[begin])], axis=1)

        for batch in (big.slice(k, 50) for big in batches for k in range(0, big.num_rows, 50)):
            out, column = [], {name: batch.column(k) for k, name in enumerate(batch.schema.names)}
            for k in range(batch.num_rows):
                if column["links"][k].is_valid:
                    links = column["links"][k].values
                elif column["a"][k].is_valid:
                    texts, figures = judged({c: column[c][k].values.to_numpy() for c in ("a", "b", "size_a", "size_b")}, links)
                else:
                    codes = column["codes"][k].values.to_numpy()
                    sums = figures[codes].sum(axis=0).tolist() if len(codes) else [0] * 4
                    out.append((*(column[c][k].as_py() for c in ("doc_id", "n_a", "n_b")), *sums,
                                ";".join(map(texts.__getitem__, codes.tolist()))))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), [*[pa.int64()] * 7, pa.string()])],
                                                 names=[f.split()[0] for f in ALIGNED.split(", ")])

    return rows.mapInArrow(run, ALIGNED)


def align(docs: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """How the tokens of two vocabularies lie over each of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the numbers of tokens on both sides (``n_a``, ``n_b``), of groups and of links,
    ``n_best`` (links that no other first-side partner of their second token outnumbers in the corpus),
    ``count_sum`` (the corpus counts of all links), and ``groups``: ``a1,a2|b1;a3|b2,b3`` by token ids.
    Null and empty texts, and those that the tokens do not spell out, have zeros and no groups.
    Ids may be null or repeat; other columns are ignored.
    """
    staging = Staging(docs.sparkSession, "alignment")
    tokenised = staging.keep(tokens(docs, first, second), "tokens", "zstd")
    counts = staging.keep(link_counts(tokenised), "counts")
    links = (tokenised.select("block", F.explode("pairs").alias("pair")).join(counts, "pair").groupBy("block")
             .agg(F.collect_list(F.struct("pair", "count", "best")).alias("links")))
    rows = (tokenised.drop("pairs", "counts").withColumn("turn", F.when(F.col("a").isNull(), 2).otherwise(1))
            .unionByName(links.withColumn("turn", F.lit(0)), allowMissingColumns=True))
    return _judged(dealt(rows, "block", "turn"), first, second)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alignment of a byte-level and a piece vocabulary over ``documents``, groups as a digest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = align(docs, read_vocabulary("byte_bpe_50k.json"), read_vocabulary("piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.when(F.col("n_a") == 0, F.lit("")).otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
