"""A Merkle manifest of a dataset, with a proof for every row.

Rows are hashed into leaves.  Each source is a tree over its leaves in order of their ids, and the
roots of the sources are the leaves of one more tree, whose root stands for the whole dataset.  A
node is the hash of up to ``FANOUT`` consecutive nodes below it.

A proof holds the siblings on the way from a leaf to the root.  Every inner node first knows its
parent and its siblings there.  By pointer jumping, each node then takes over the segment of the
node it points to and points where that one pointed, so the distance covered doubles with every
join until all point at the root.  Leaves join last, a run of siblings at a time: a proof is put
together only where its row is read, and never shuffled row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.staging import Staging

FANOUT = 16
#: Name of the tree over the roots of all sources; names of sources begin with ``=``.
TOP = "/"


def digest(text: Column) -> Column:
    """SHA-256 in lowercase hexadecimal digits."""
    return F.sha2(text, 256)


def row_hash(*columns: str | Column) -> Column:
    """The leaf of a row: each value with its length in UTF-8 bytes in front, ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]))


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda below, step: digest(F.concat(step["left"], below, step["right"])))


def siblings(path: Column) -> Column:
    """All sibling hashes of ``path`` from the leaf up, left to right, in one text."""
    return F.concat_ws("", F.transform(path, lambda step: F.concat(step["left"], step["right"])))


def _numbered(nodes: DataFrame, order: Sequence[str], staging: Staging) -> DataFrame:
    """``nodes`` with ``place`` (from 0) and ``total`` within their ``tree``.

    Sorted ranges are counted first, so that a source of any size is spread over many tasks.
    """
    keys = ["tree", *order]
    placed = staging.keep(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
                          .select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at")),
                          "sorted")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    ranges = staging.keep(ranges.select("tree", "range", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                                        F.sum("n").over(tree).alias("total")), "ranges")
    return (placed.join(ranges, ["tree", "range"])
            .withColumn("place", F.col("before") + F.col("at") - F.col("first"))
            .drop("range", "at", "first", "before"))


def _name(level: int, place: Column) -> Column:
    return F.concat_ws(" ", F.lit(level), place, "tree")


def _levels(leaves: DataFrame, staging: Staging) -> list[DataFrame]:
    """The levels above ``leaves`` (``tree``, ``place``, ``total``, ``hash``, ``own``).

    Each node has the same columns and its ``children`` in order; ``own`` is the node's name.
    """
    levels, nodes = [], leaves
    most = leaves.agg(F.max("total")).first()[0] or 0
    while most > 1:
        above = F.floor(F.col("place") / FANOUT)
        nodes = (nodes.where("total > 1").groupBy("tree", above.alias("place"))
                 .agg(F.max(F.ceil(F.col("total") / FANOUT)).alias("total"),
                      F.sort_array(F.collect_list(F.struct("place", "hash", "own"))).alias("children"))
                 .withColumn("hash", digest(F.concat_ws("", "children.hash")))
                 .withColumn("own", _name(len(levels) + 1, F.col("place"))))
        nodes = staging.keep(nodes, "level")
        levels.append(nodes)
        most = -(-most // FANOUT)
    return levels


def _beside(at: Column) -> Column:
    """The hashes of ``children`` on both sides of number ``at``."""
    hashes = F.col("children.hash")
    return F.struct(F.concat_ws("", F.slice(hashes, F.lit(1), at)).alias("left"),
                    F.concat_ws("", F.slice(hashes, at + 2, F.lit(FANOUT))).alias("right"))


def _pointers(level: DataFrame) -> DataFrame:
    """Each child of the nodes of ``level`` with the node above it and the siblings on the way."""
    return (level.select("own", "children", F.posexplode("children").alias("at", "child"))
            .select(F.col("child.own").alias("node"), F.col("own").alias("up"), F.array(_beside(F.col("at"))).alias("path")))


def prove(rows: DataFrame, leaf: Column, group: str = "source", order: str = "doc_id",
          keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of all ``rows`` with ``leaf``, ``subroot``, ``root`` and ``path``.

    ``leaf`` is the hash of a row.  Rows of a ``group`` are ordered by ``order``, nulls first and equal
    ones by their hashes; groups by the bytes of their names, null first.  ``path`` lists, from the leaf
    up, the sibling hashes to the ``left`` and ``right``; ``fold`` leads it to the root.  A row that is
    alone in its group is that group's root, and a single group's root is the dataset's.  An empty table
    has no proofs.  Names in ``keep`` must differ from the four that are added.
    """
    staging = Staging(rows.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = staging.keep(rows.select(tree.alias("tree"), F.col(order).alias("rank"), leaf.alias("hash"),
                                      F.struct(*keep).alias("own")), "leaves")
    leaves = _numbered(leaves, ["rank", "hash"], staging).drop("rank")
    levels = _levels(leaves, staging)

    single = leaves.where("total = 1").select("tree", "hash", _name(0, F.lit(0)).alias("own"))
    tops = single
    for level in levels:
        tops = tops.union(level.where("total = 1").select("tree", "hash", "own"))
    tops = staging.keep(tops, "subroots")
    named = tops.select(F.lit(TOP).alias("tree"), F.col("tree").alias("rank"), "hash", "own")
    joint = _levels(_numbered(named, ["rank"], staging).drop("rank"), staging)
    top = (joint[-1] if joint else tops).select("hash").first()
    root = F.lit(top["hash"] if top else None).cast("string")

    steps = None
    for level in [*levels[1:], *joint]:
        steps = _pointers(level) if steps is None else steps.union(_pointers(level))
    runs = leaves.where("total = 1").select(_name(0, F.lit(0)).alias("node"), F.array(F.struct("place", "hash", "own")).alias("children"),
                                            F.lit(False).alias("hashed"))
    if levels:
        runs = runs.union(levels[0].select(F.col("own").alias("node"), "children", F.lit(True)))
    if steps is None:
        runs = runs.select("*", root.alias("subroot"), F.expr("cast(array() as array<struct<left:string,right:string>>)").alias("rest"))
    else:
        subroots = tops.select(F.col("own").alias("node"), F.col("hash").alias("subroot"))
        steps = staging.keep(steps.join(subroots, "node", "left"), "segments")
        covered = 1
        while covered < len(levels) + len(joint):
            beyond = steps.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("rest"),
                                  F.col("subroot").alias("above"))
            steps = staging.keep(steps.join(beyond, "up", "left").select(
                "node", F.col("next").alias("up"), F.concat("path", F.coalesce("rest", F.expr("slice(path, 1, 0)"))).alias("path"),
                F.coalesce("subroot", "above").alias("subroot")), "segments")
            covered *= 2
        runs = (runs.join(steps.select("node", "subroot", F.col("path").alias("rest")), "node", "left")
                .withColumn("subroot", F.coalesce("subroot", root))
                .withColumn("rest", F.coalesce("rest", F.expr("cast(array() as array<struct<left:string,right:string>>)"))))
    own = F.when(F.col("hashed"), F.array(_beside(F.col("at")))).otherwise(F.slice("rest", F.lit(1), F.lit(0)))
    return (runs.select("*", F.posexplode("children").alias("at", "child"))
            .select("child.own.*", F.col("child.hash").alias("leaf"), "subroot", root.alias("root"),
                    F.concat(own, "rest").alias("path")))
