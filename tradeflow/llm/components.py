"""Connected components of a graph held as an edge table.

Alternating large-star and small-star passes: each node's neighbours are linked to the
smallest of them until every component is a star around its smallest node.  Passes are
joins and grouped minima, so a node with very many neighbours is aggregated before it is
shuffled and never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.staging import Staging


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    centre = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (both.where("v > u").join(centre, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    centre = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(centre, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.where("u <> v").union(centre.select("u", F.col("m").alias("v"))).distinct()


def _digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, staging: Staging) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``u``, ``v`` long).

    The component is the smallest node reachable.  Edges may repeat and have either
    direction; null ends and loops are left out, and a node with no other edge has no row.
    """
    now = staging.keep(edges.where("u <> v").select("u", "v"), "edges")
    seen = _digest(now)
    while seen[0]:
        now = staging.keep(_small_star(_large_star(now)), "edges")
        digest = _digest(now)
        if digest == seen:
            break
        seen = digest
    stars = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
