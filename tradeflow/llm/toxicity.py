"""Toxic documents by class-conditional Kneser-Ney language models.

Two bigram models are learnt, one from toxic and one from ordinary labelled documents.  A
bigram counts once per document.  Discounted mass goes to how many different words a word
follows in its class, and from there to counts that both classes share: in how many of them
the word occurs.  An expression that is rare in both is judged by the shared counts and
favours neither, and copies of one document add no new neighbours, so they carry no weight.

A text is read in passages.  The length-normalised log-likelihoods of both models are
compared over the whole text and over its most suspicious passages, because one insult does
not get less toxic when the text around it gets longer.  A logistic curve, fitted on labelled
documents that the models have not seen, turns the comparisons into a score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.staging import Staging
from tradeflow.llm.words import LETTERS, for_python, hash_words, mix, text_blocks

#: Labelled documents per class that are learnt from, at most.
LEARNT = 4000
DISCOUNT = 0.75
#: Words in the passages whose likelihoods are compared.
PASSAGES = (1, 4)
_TOXIC, _ORDINARY = 0, 1  # columns of every count


class Counts(NamedTuple):
    """Sorted 64-bit keys with one column of numbers per class; the last row is for other keys."""

    keys: np.ndarray
    values: np.ndarray

    def of(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        known = self.keys[np.minimum(at, len(self.keys) - 1)] == keys if len(self.keys) else at < 0
        return self.values[np.where(known, at, len(self.keys))]


class Model(NamedTuple):
    """Log-likelihoods of a word after a word, in each class, and the fitted curve."""

    pairs: Counts
    contexts: Counts
    words: Counts
    weights: np.ndarray

    def evidence(self, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Toxic minus ordinary log-likelihood of each word, after the word before and by itself."""
        total, kinds = np.split(self.contexts.of(before), 2, axis=1)
        backed = self.words.of(word)
        seen = np.maximum(self.pairs.of(mix(before) ^ word) - DISCOUNT, 0)
        own = (seen + DISCOUNT * kinds * backed) / np.maximum(total, 1)
        after, alone = np.log(np.where(total > 0, own, backed)), np.log(backed)
        return after[:, _TOXIC] - after[:, _ORDINARY], alone[:, _TOXIC] - alone[:, _ORDINARY]

    def compare(self, texts: pa.Array) -> np.ndarray:
        """One row per text: the whole text, then the strongest passage of each length."""
        words = hash_words(texts, LETTERS)
        before = np.concatenate([[np.uint64(0)], words.hashes[:-1]]).astype(np.uint64)[:len(words.hashes)]
        before[words.first[words.last > words.first]] = 0
        after, alone = self.evidence(before, words.hashes)
        out = np.zeros((len(texts), 1 + len(PASSAGES)))
        for k, (a, b) in enumerate(zip(words.first, words.last)):
            if b > a:
                out[k, 0] = after[a:b].mean()
                sums = np.concatenate([[0.0], np.cumsum(alone[a:b])])
                for j, size in enumerate(PASSAGES):
                    size = min(size, b - a)
                    out[k, 1 + j] = (sums[size:] - sums[:-size]).max() / size
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_terms(self.compare(texts)) @ self.weights, -30, 30)))


def _terms(compared: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(compared)), compared])


def _pairs(docs: DataFrame) -> DataFrame:
    """Each word pair of each document once, with the document's label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for big in batches for b in text_blocks(big)):
            words = hash_words(batch.column(0), LETTERS)
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for k, (a, b) in enumerate(zip(words.first, words.last)):
                if b > a:
                    own = words.hashes[a:b]
                    before = np.concatenate([np.zeros(1, np.uint64), own[:-1]])
                    pair, at = np.unique(mix(before) ^ own, return_index=True)
                    columns = [before[at], own[at], pair]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c.view(np.int64)) for c in columns]
                        + [pa.array(np.full(len(at), toxic[k], np.int32))],
                        names=["before", "word", "pair", "toxic"])

    return for_python(docs).select("text", F.col("toxic").cast("int")).mapInArrow(
        run, "before long, word long, pair long, toxic int")


def _table(df: DataFrame) -> Counts:
    """A key column and its numbers in the driver; the documents learnt from bound its size."""
    found = df.toArrow()
    keys = found.column(0).to_numpy().view(np.uint64)
    order = np.argsort(keys)
    values = np.column_stack([c.to_numpy() for c in found.columns[1:]]).astype(float)
    return Counts(keys[order], np.vstack([values[order], np.zeros(values.shape[1])]))


def _count(docs: DataFrame, staging: Staging) -> tuple[Counts, Counts, Counts]:
    """Counts of pairs, of contexts with their kinds of followers, and backed-off likelihoods.

    What was seen only once stands for all that is rare and is left to the shared counts.
    """
    pairs = staging.keep(_pairs(docs).groupBy("before", "word", "pair")
                         .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o")), "pairs")
    kinds = [F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in ("t", "o")]
    contexts = pairs.groupBy("before").agg(F.sum("t").alias("t"), F.sum("o").alias("o"), *kinds)
    follows = pairs.groupBy("word").agg(*kinds)
    all_kinds = np.array(pairs.agg(*kinds).first(), dtype=float)
    in_classes = np.array(follows.agg(*[F.count_if(F.col(f"{c}_kinds") > 0) for c in ("t", "o")]).first(), dtype=float)
    words = _table(follows.where("t_kinds + o_kinds > 1"))
    own, total = words.values, np.maximum(all_kinds, 1)
    shared = np.maximum((own > 0).sum(axis=1, keepdims=True), 1) / max(in_classes.sum(), 1)
    left = np.where(all_kinds > 0, DISCOUNT * in_classes / total, 1)
    likely = np.maximum(own - DISCOUNT, 0) / total + left * shared
    return (_table(pairs.where("t + o > 1").select("pair", "t", "o")),
            _table(contexts.where("t + o > 1")), Counts(words.keys, likely))


def _fit(compared: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton's method."""
    x, w = _terms(compared), np.zeros(compared.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - p) - 0.01 * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w))
        w = w + np.linalg.solve(bend, slope)
    return w


def learn(docs: DataFrame, labels: DataFrame, learnt: int = LEARNT) -> Model:
    """Models of the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    At most ``learnt`` documents of each class are used, chosen by a hash of their id; a
    quarter of them fits the curve.  A document labelled both ways counts as toxic; null
    labels say nothing.  Without examples of both classes every text scores near 0.
    """
    staging = Staging(docs.sparkSession, "toxicity")
    known = (labels.where("doc_id is not null and toxic in (0, 1)")
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .withColumn("draw", F.xxhash64("doc_id")))
    chosen = [known.where(F.col("toxic") == c).orderBy("draw", "doc_id").limit(learnt) for c in (0, 1)]
    marked = staging.keep(docs.select("doc_id", "text")
                          .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id"), "learnt")
    fits = F.pmod("draw", F.lit(4)) == 0
    pairs, contexts, words = _count(marked.where(~fits), staging)
    model = Model(pairs, contexts, words, np.zeros(0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for big in batches for b in text_blocks(big)):
            compared = shared.value.compare(batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(list(compared), pa.list_(pa.float64()))], names=["toxic", "compared"])

    seen = (marked.where(fits).select("text", F.col("toxic").cast("int"))
            .mapInArrow(run, "toxic int, compared array<double>").toPandas())
    if seen["toxic"].nunique() < 2:
        return model._replace(weights=np.array([-10.0] + [0.0] * (1 + len(PASSAGES))))
    return model._replace(weights=_fit(np.vstack(seen["compared"]), seen["toxic"].to_numpy()))


def score(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1, higher for likelier toxic texts.

    Null, empty and wordless texts get the score of a text without any evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for big in batches for b in text_blocks(big)):
            texts = batch.column(batch.schema.get_field_index("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index(c)) for c in kept]
                + [pa.array(shared.value.score(texts))], names=[*kept, name])

    frame = for_python(docs).select(*kept)
    return frame.mapInArrow(run, T.StructType([*frame.schema.fields, T.StructField(name, T.DoubleType())]))


def held_out() -> Column:
    """Whether a document is kept out of learning: every fifth, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document, by models that never saw the held-out ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = score(docs, learn(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
