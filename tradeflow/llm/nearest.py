"""Nearest neighbours through a forest of random-projection trees.

The trees are grown from a bounded sample: each node cuts its vectors at the median of a random
projection.  Every vector is then put into its leaf of every tree.  A query walks all trees
through one priority queue, always taking up the branch that lies least far beyond the cuts, so
promising leaves of any tree come first.  The vectors of the leaves it reaches are ranked by
exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.groups import dealt, grid, grouped
from tradeflow.llm.staging import Staging
from tradeflow.llm.vectors import matrix, usable

TREES = 4
#: Vectors per leaf that the depth of the trees aims at, and on each side of one comparison.
LEAF, BLOCK = 200, 2000
#: Vectors that the trees are grown from, at most.
SAMPLE = 20_000
#: Leaves that a query visits over all trees, in multiples of one tree's leaves.  High, for vectors
#: without any structure; clustered vectors need far fewer.
VISITED = 2.0
#: Neighbours that a task holds before it hands them on.
HELD = 200_000
FOUND = "query_id long, vec_id long, score double"


class Forest(NamedTuple):
    """Complete trees: node ``n`` has the children ``2n + 1`` and ``2n + 2``."""

    planes: np.ndarray
    cuts: np.ndarray
    depth: int

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """How far each row lies above the cut of each node: rows x trees x nodes."""
        return np.einsum("id,tnd->itn", rows, self.planes, optimize=True) - self.cuts

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row in each tree."""
        above = self.margins(rows) > 0
        node = np.zeros(above.shape[:2], dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + np.take_along_axis(above, node[..., None], 2)[..., 0]
        return node - self.cuts.shape[1]

    def search(self, margins: np.ndarray, visited: int) -> list[tuple[int, int]]:
        """The ``visited`` best (tree, leaf) pairs for the margins of one query."""
        inner, out = self.cuts.shape[1], []
        margins = margins.tolist()
        queue = [(0.0, tree, 0) for tree in range(len(self.cuts))]
        while queue and len(out) < visited:
            beyond, tree, node = heapq.heappop(queue)
            while node < inner:
                margin = margins[tree][node]
                near, far = (2 * node + 2, 2 * node + 1) if margin > 0 else (2 * node + 1, 2 * node + 2)
                heapq.heappush(queue, (beyond + margin * margin, tree, far))
                node = near
            out.append((tree, node - inner))
        return out


def grow(rows: np.ndarray, depth: int, trees: int = TREES) -> Forest:
    """Trees that halve ``rows`` at every node."""
    nodes = 2 ** depth - 1
    planes = np.random.default_rng(11).normal(size=(trees, nodes, rows.shape[1]))
    planes /= np.linalg.norm(planes, axis=2, keepdims=True)
    cuts = np.zeros((trees, nodes))
    for tree in range(trees):
        held = {0: rows}
        for node in range(nodes):
            own = held.pop(node)
            at = own @ planes[tree, node]
            cuts[tree, node] = np.median(at) if len(at) else 0.0
            held[2 * node + 1], held[2 * node + 2] = own[at <= cuts[tree, node]], own[at > cuts[tree, node]]
    return Forest(planes, cuts, depth)


def _placed(vectors: DataFrame, forest: Forest, visited: int | None) -> DataFrame:
    """Each vector with its leaves, or with those that it visits as a query."""
    shared = vectors.sparkSession.sparkContext.broadcast(forest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for big in batches:
            for start in range(0, big.num_rows, 500):
                batch = big.slice(start, 500)
                rows, trees = matrix(batch.column(1)), shared.value
                if visited is None:
                    leaves = trees.leaves(rows) + np.arange(len(trees.cuts)) * 2 ** trees.depth
                else:
                    leaves = [[t * 2 ** trees.depth + leaf for t, leaf in trees.search(m, visited)]
                              for m in trees.margins(rows)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(leaves), pa.list_(pa.int64()))],
                                                 names=[*batch.schema.names, "leaves"])

    schema = T.StructType([*vectors.schema.fields, T.StructField("leaves", T.ArrayType(T.LongType()))])
    return (vectors.mapInArrow(run, schema)
            .select("vec_id", "embedding", F.lit(visited is not None).alias("probe"), F.explode("leaves").alias("leaf")))


def _first(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` nearest vectors of each query in ``found`` (queries, vectors, scores), each once."""
    query, vector, score = map(np.concatenate, zip(*found))
    order = np.lexsort((vector, -score, query))
    query, vector, score = query[order], vector[order], score[order]
    new = np.ones(len(query), dtype=bool)  # a pair that met in several trees has one score, so it stands together
    new[1:] = (query[1:] != query[:-1]) | (vector[1:] != vector[:-1])
    query, vector, score = query[new], vector[new], score[new]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], vector[kept], score[kept]


def _best(placed: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest vectors of each query among those that each task compares it with."""

    def compared(part: pa.Table) -> tuple[np.ndarray, ...]:
        probe, ids, rows = part["probe"].to_numpy(), part["vec_id"].to_numpy(), matrix(part["embedding"])
        asked, given = np.flatnonzero(probe), np.flatnonzero(~probe)
        near = rows[asked] @ rows[given].T
        near[ids[asked][:, None] == ids[given]] = -np.inf
        least = np.partition(near, -k, axis=1)[:, -k] if len(given) > k else np.full(len(asked), -2.0)
        q, v = np.nonzero(near >= np.maximum(least - 1e-9, -2)[:, None])
        q, v = asked[q], given[v]
        exact = (rows[q] * rows[v]).sum(axis=1)  # the same for equal vectors, unlike the matrix product
        return _first([(ids[q], ids[v], exact)], k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for part in grouped(batches, "part"):
            found.append(compared(part))
            held += len(found[-1][0])
            if held > HELD:
                found = [_first(found, k)]
                held = len(found[0][0])
                if held > HELD // 2:  # too many queries to hold: later stages merge what is handed on
                    yield pa.RecordBatch.from_arrays([*map(pa.array, found[0])], names=["query_id", "vec_id", "score"])
                    found, held = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([*map(pa.array, _first(found, k))], names=["query_id", "vec_id", "score"])

    return dealt(placed, "part").mapInArrow(run, FOUND)


def _found(vectors: DataFrame, queries: DataFrame, size: int, k: int, visited: float, staging: Staging) -> DataFrame:
    """Neighbours among the vectors of length ``size``, from all leaves that their queries reach."""
    vectors, queries = (v.where(F.size("embedding") == size) for v in (vectors, queries))
    count = vectors.count()
    rows = matrix(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()["embedding"])
    depth = max(0, min(round(log2(count / LEAF)) if count > LEAF else 0, int(log2(len(rows))) - 4))
    forest = grow(rows, depth)
    stops = TREES if depth == 0 else ceil(visited * 2 ** depth)
    placed = staging.keep(_placed(vectors, forest, None).union(_placed(queries, forest, stops)), "leaves")
    return _best(grid(placed, "leaf", BLOCK), k)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, visited: float = VISITED) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each of ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both have ``vec_id`` and ``embedding``; a query never finds its own id.  Nearness is the
    cosine, ties go to the smaller id.  Vectors without a direction take no part.  Only vectors of
    one length can be compared, so each length has a forest of its own.
    """
    spark, staging = vectors.sparkSession, Staging(vectors.sparkSession, "nearest")
    vectors, queries = usable(vectors), usable(queries)
    found = spark.createDataFrame([], FOUND)
    for row in vectors.select(F.size("embedding").alias("size")).distinct().collect():
        found = found.union(_found(vectors, queries, row["size"], k, visited, staging))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
