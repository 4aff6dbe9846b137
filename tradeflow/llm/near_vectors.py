"""Near-duplicate embeddings by random-hyperplane signs, checked by exact cosine.

In each of several tables a vector's bucket is the signs of its products with a few random
planes.  Vectors of one bucket are compared as matrices, in blocks of bounded size, and a pair
is counted only in the first table where it meets.  What leaves a block is one row per linked
vector: how many links it has there, and a representative that it is connected to.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.components import connected_components
from tradeflow.llm.groups import dealt, grouped
from tradeflow.llm.staging import Staging
from tradeflow.llm.vectors import matrix, usable

#: Largest chance that a pair at the threshold shares no bucket.
MISSED = 1e-4
#: Vectors per bucket that the number of planes aims at, and per block of comparisons.
BUCKET, BLOCK = 64, 256


def tables_for(count: int, threshold: float) -> tuple[int, int]:
    """Planes per table, growing with the number of vectors, and tables for the wanted recall."""
    planes = max(4, round(log2(max(count, 1) / BUCKET)))
    meet = (1 - acos(threshold) / pi) ** planes
    return planes, ceil(log(MISSED) / log(1 - meet))


def _signs(vectors: DataFrame, planes: int, tables: int) -> DataFrame:
    """``vectors`` with one bucket per table; each length of vector has planes of its own."""
    schema = T.StructType([*vectors.schema.fields, T.StructField("signs", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("embedding"))
            sizes = np.asarray(column.value_lengths())
            for size in np.unique(sizes):
                rows = pa.array(np.flatnonzero(sizes == size))
                part = batch.take(rows)
                normals = np.random.default_rng([7, int(size)]).normal(size=(int(size), planes * tables))
                bits = (matrix(column.take(rows)) @ normals > 0).reshape(len(rows), tables, planes)
                codes = (bits << np.arange(planes)).sum(axis=2).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(list(codes), pa.list_(pa.int32()))],
                    names=[*part.schema.names, "signs"])

    return vectors.mapInArrow(run, schema)


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric link matrix is connected to."""
    root = np.arange(len(linked))
    while True:
        least = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
        if (least == root).all():
            return root
        root = least


def _links(placed: DataFrame, threshold: float) -> DataFrame:
    """Links of each vector and one connection, per block of a bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in grouped(batches, "part"):
            if part.num_rows < 2:
                continue
            ids, weight = part["vec_id"].to_numpy(), part["copies"].to_numpy()
            block, rows = part["block"].to_numpy(), matrix(part["embedding"])
            linked = rows @ rows.T >= threshold
            np.fill_diagonal(linked, False)
            linked |= linked.T
            if not linked.any():
                continue
            root = _roots(linked)
            # Rows of one block also meet in that block's own part; count them only there.
            if block.min() < block.max():
                linked &= block[:, None] != block[None, :]
            a, b = np.nonzero(linked)
            table = int(part["table"][0].as_py())
            signs = part["signs"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[:, :table]
            new = ~(signs[a] == signs[b]).any(axis=1)
            count = np.bincount(a[new], weight[b[new]], minlength=len(ids)).astype(np.int64)
            told = np.flatnonzero((count > 0) | (root != np.arange(len(ids))))
            yield pa.RecordBatch.from_arrays([pa.array(x[told]) for x in (ids, count, ids[root])],
                                             names=["vec_id", "links", "root"])

    return dealt(placed, "part").mapInArrow(run, "vec_id long, links long, root long")


def _in_parts(signed: DataFrame) -> DataFrame:
    """Every vector in every table: pairs of blocks of its bucket."""
    rows = (signed.select("*", F.posexplode("signs").alias("table", "sign"))
            .withColumn("bucket", F.xxhash64("table", "sign", F.size("embedding"))))
    sizes = (rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("bucket", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    return (rows.join(sizes, "bucket").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select(F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("part"),
                    "block", "table", "vec_id", "copies", "embedding", "signs"))


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``embeddings``.

    Vectors are linked where their cosine is at least ``threshold``.  ``component_id`` is the
    smallest ``vec_id`` reachable by links, and ``kept`` marks one row that has it.  Vectors
    without a direction, and vectors of different lengths, are not linked, but of equal rows
    only one is kept.  Equal vectors are compared as one.  Ids may be null, which counts as
    largest, or repeat.
    """
    staging = Staging(embeddings.sparkSession, "near-vectors")
    print_of = [F.xxhash64("embedding").alias("print_a"), F.xxhash64(F.lit(1), "embedding").alias("print_b")]
    keyed = staging.keyed(embeddings.select(F.col("vec_id").cast("long"), "embedding"))
    # Up to the last step rows go by their keys.
    vectors = usable(keyed.select(F.col("row_key").alias("vec_id"), "embedding"))
    members = vectors.select("vec_id", *print_of)
    classes = staging.keep(members.groupBy("print_a", "print_b")
                           .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")), "classes")
    one = vectors.join(classes.select(F.col("first").alias("vec_id"), "copies"), "vec_id")
    signed = staging.keep(_signs(one, *tables_for(classes.count(), threshold)), "signs")
    found = staging.keep(_links(_in_parts(signed), threshold), "links")
    joined = connected_components(found.select(F.col("vec_id").alias("u"), F.col("root").alias("v")), staging)
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links")).withColumnRenamed("vec_id", "first")
    known = (members.join(classes, ["print_a", "print_b"]).join(links, "first", "left")
             .join(joined, F.col("first") == F.col("node"), "left")
             .select(F.col("vec_id").alias("row_key"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component")))
    alone = (keyed.join(vectors.select(F.col("vec_id").alias("row_key")), "row_key", "left_anti")
             .groupBy("vec_id", "embedding").agg(F.min("row_key").alias("row_key"))
             .select("row_key", F.lit(True).alias("alone")))
    rows = staging.keep(keyed.select("row_key", "vec_id").join(known, "row_key", "left").join(alone, "row_key", "left")
                        .withColumn("group", F.coalesce("component", "row_key")), "rows")
    least = F.min(F.struct(F.col("vec_id").isNull().alias("unnamed"), "vec_id", "row_key")).alias("least")
    kept = F.when(F.col("component").isNull(), F.col("alone").isNotNull()).otherwise(
        F.col("least.row_key") == F.col("row_key"))
    return (rows.join(rows.groupBy("group").agg(least), "group")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.col("least.vec_id").alias("component_id"), kept.alias("kept")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all rows of ``embeddings``."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
