"""Range-sorted numbering against a plain window, top-k and attached means."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tradeflow.operators import ranking


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    sides = ["buy", "sell", None, "hold"]
    weights = [45, 45, 2, 8]
    out = []
    for i in range(n):
        price = None if rnd.random() < 0.03 else rnd.randint(10000, 10100) / 100
        out.append((rnd.choices(sides, weights)[0], price, i))
    return out


def test_rank_within_equals_row_number(spark):
    df = spark.createDataFrame(_rows(), "side string, price double, seq long").repartition(5)
    got = ranking.rank_within(df, ["side"], ["price", "seq"], partitions=7)
    w = Window.partitionBy("side").orderBy(F.col("price").asc_nulls_first(), "seq")
    want = df.withColumn("rank", F.row_number().over(w))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_top_k_keeps_the_cheapest(spark):
    df = spark.createDataFrame(_rows(), "side string, price double, seq long").where("price is not null")
    top = ranking.top_k(df, ["side"], ["price", "seq"], 5)
    counts = {r["side"]: r["count"] for r in top.groupBy("side").count().collect()}
    assert set(counts.values()) == {5}
    for side in counts:
        part = df.where(F.col("side").eqNullSafe(F.lit(side)))
        want = [r["seq"] for r in part.orderBy("price", "seq").limit(5).collect()]
        got = [r["seq"] for r in top.where(F.col("side").eqNullSafe(F.lit(side))).orderBy("rank").collect()]
        assert got == want


def test_group_average_is_exact_and_broadcast(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 4.0), ("b", 6.0)], "g string, price double")
    whole = {r["g"]: r["avg_price_overall"] for r in ranking.with_group_average(df).collect()}
    assert set(whole.values()) == {11.0 / 3}
    per = {(r["g"], r["avg_price_overall"]) for r in ranking.with_group_average(df, ["g"]).collect()}
    assert per == {("a", 1.0), ("b", 5.0)}
