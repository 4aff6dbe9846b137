"""Mixing sources to target weights by proportionate-fair scheduling.

Each source is cut into blocks of about equal size.  A source of weight w releases its k-th
block at k / w and must place it by (k + 1) / w, counted in slots of the mixture; the released
block with the earliest deadline takes the next slot.  At every point of the mixture each
source is then less than one block away from its target share.  When a source runs out, the
others share its slots by their weights, so every document is placed.

Releases and deadlines are exact integers and follow from the weights by arithmetic.  One task
deals out the slots, a block at a time, and holds one entry per source.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.staging import Staging

#: UTF-8 bytes of text per block.
BLOCK = 100_000
PLAN = "source string, block long, slot long"


def _whole(weights: list[float]) -> list[int]:
    """Integers in exactly the proportions of ``weights``."""
    exact = [Fraction(w) for w in weights]
    common = lcm(*(w.denominator for w in exact))
    return [int(w * common) for w in exact]


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> Iterator[tuple[str, int]]:
    """Source and number of the block in each slot, earliest deadline first.

    Sources that weigh nothing follow, in equal shares, when all others have run out.
    """
    names = sorted(s for s, n in blocks.items() if n and weights[s] > 0)
    weight = dict(zip(names, _whole([weights[s] for s in names])))
    # Sources in the order they run out, with the blocks of those before and the weights of the rest.
    names.sort(key=lambda s: Fraction(blocks[s], weight[s]))
    count, share = [blocks[s] for s in names], [weight[s] for s in names]
    gone, rest = [0], [sum(share)]
    for n, w in zip(count, share):
        gone.append(gone[-1] + n)
        rest.append(rest[-1] - w)

    def due(source: int, block: int) -> tuple[int, int]:
        """The slots before and after the moment at which ``source`` is owed ``block`` blocks."""
        out = bisect_left(range(len(names)), True, key=lambda i: count[i] * share[source] >= block * share[i])
        whole, part = divmod(block * rest[out], share[source])
        return gone[out] + whole, gone[out] + whole + (part > 0)

    waiting = [(0, i, 0) for i in range(len(names))]
    ready: list[tuple[int, int, int, int]] = []
    for slot in range(gone[-1]):
        while waiting and waiting[0][0] <= slot:
            _, i, block = heapq.heappop(waiting)
            following, deadline = due(i, block + 1)
            heapq.heappush(ready, (deadline, i, block, following))
        _, i, block, following = heapq.heappop(ready)
        yield names[i], block
        if block + 1 < count[i]:
            heapq.heappush(waiting, (following, i, block + 1))
    idle = {s: n for s, n in blocks.items() if n and not weights[s] > 0}
    if idle:
        yield from schedule(idle, dict.fromkeys(idle, 1))


def _plan(sources: DataFrame, weights: dict[str, float]) -> DataFrame:
    """The slot of every block of ``sources`` (``source``, ``blocks``, ``size``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        target = {r["source"]: weights.get(r["source"], max(r["size"], 1) ** 0.5) for r in rows}
        slots = enumerate(schedule({r["source"]: r["blocks"] for r in rows}, target))
        while part := [(source, block, slot) for slot, (source, block) in islice(slots, 10_000)]:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part)], names=["source", "block", "slot"])

    return sources.repartition(1).mapInArrow(run, PLAN)


def _in_blocks(docs: DataFrame, block: int, staging: Staging) -> DataFrame:
    """Each document's block in its source: a running total over documents in hashed order.

    Sorted ranges of documents are summed first and the sums added up, so that a source with
    a large share of all documents is spread over many tasks.
    """
    keys = ["source", "draw", "row_key"]
    placed = staging.keep(
        docs.select("row_key", "doc_id", F.coalesce("source", F.lit("")).alias("source"),
                    F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"),
                    F.xxhash64("doc_id", "text").alias("draw"))
        .repartitionByRange(*keys).withColumn("range", F.spark_partition_id()), "placed")
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = (placed.groupBy("source", "range").agg(F.sum("size").alias("sum"))
            .select("source", "range", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before")))
    within = (Window.partitionBy("source", "range").orderBy("draw", "row_key")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (placed.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(sums, ["source", "range"])
            .select("row_key", "doc_id", "source", "size", "draw",
                    F.floor((F.col("before") + F.col("within")) / block).alias("block")))


def _mix(docs: DataFrame, weights: dict[str, float] | None, block: int) -> DataFrame:
    """``mix`` of ``docs`` with a ``row_key``, which it returns as well."""
    staging = Staging(docs.sparkSession, "mixing")
    cut = staging.keep(_in_blocks(docs, block, staging), "blocks")
    sources = cut.groupBy("source").agg((F.max("block") + 1).alias("blocks"), F.sum("size").alias("size"))
    return (cut.join(_plan(sources, weights or {}), ["source", "block"])
            .select("row_key", "doc_id", "source", "size", "draw", "block", "slot"))


def mix(docs: DataFrame, weights: dict[str, float] | None = None, block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``block`` and ``slot`` of every document.

    Documents in order of ``slot`` (then ``draw``) are the mixture.  ``weights`` has one entry
    per source; a source that it leaves out, and every source where it is null, weighs the
    square root of its size.  A null source counts as the source named by the empty text.
    """
    return _mix(docs.withColumn("row_key", F.monotonically_increasing_id()), weights, block).drop("row_key")


def in_mixed_order(docs: DataFrame, weights: dict[str, float] | None = None, stored: bool = False) -> DataFrame:
    """``docs``, which may have any other columns, sorted into the mixture.

    ``stored`` says that it has each row of some files once, which saves a copy (see ``Staging.keyed``).
    """
    keyed = Staging(docs.sparkSession, "mixing").keyed(docs.select(F.struct("*").alias("row")), stored)
    places = _mix(keyed.select("row_key", "row.doc_id", "row.source", "row.text"), weights, BLOCK)
    return (keyed.join(places.select("row_key", "slot", "draw"), "row_key").orderBy("slot", "draw", "row_key")
            .select("row.*"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mixture of all sources."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "source", "size", "block", "slot")
