"""Approximate statistics stay within the bounds they promise, checked against exact ones."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from tradeflow.plans import inputs, ledger_jobs


def _within_rank(value, xs, p, tol):
    """Whether ``value`` is one of sorted ``xs`` holding a rank within ``tol`` of ``p * n``.

    A value repeated in ``xs`` holds every rank from its first to its last position.
    """
    first, last = bisect.bisect_left(xs, value) + 1, bisect.bisect_right(xs, value)
    target = p * len(xs)
    return first <= last and first <= target + tol and last >= target - tol


def test_price_box_approx(spark, medium_dir):
    led = inputs.the_ledger(spark, medium_dir).where("price is not null")
    prices = {}
    for r in led.select("trade_type", F.col("price").cast("double").alias("x")).collect():
        prices.setdefault(r["trade_type"], []).append(r["x"])
    for r in ledger_jobs.price_box_approx(spark, medium_dir).collect():
        xs = sorted(prices[r["trade_type"]])
        assert r["n"] == len(xs) and r["min"] == xs[0] and r["max"] == xs[-1]
        for p, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert _within_rank(r[col], xs, p, max(1.0, 0.01 * len(xs))), (r["trade_type"], col)


def test_quartiles_by_stock_day(spark, small_dir):
    led = inputs.the_ledger(spark, small_dir).where("price is not null and trade_date is not null")
    groups = {}
    for r in led.select("stock", "trade_date", "price").collect():
        groups.setdefault((r["stock"], r["trade_date"]), []).append(r["price"])
    out = ledger_jobs.approx_price_quartiles_by_stock_day(spark, small_dir).collect()
    assert len(out) == len(groups)
    for r in out:
        xs = sorted(groups[(r["stock"], r["trade_date"])])
        assert r["n"] == len(xs) and r["min"] == xs[0] and r["max"] == xs[-1]
        for p, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert _within_rank(r[col], xs, p, max(1.0, 0.01 * len(xs))), (r["stock"], col)


def test_distinct_trades_by_date(spark, medium_dir):
    valid = inputs.conformed(spark, medium_dir)
    exact = {r["trade_date"]: (r["records"], r["d"]) for r in valid.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("stock", "trade_id").alias("d")).collect()}
    out = ledger_jobs.distinct_trades_by_date_approx(spark, medium_dir).collect()
    assert len(out) == len(exact)
    for r in out:
        records, distinct = exact[r["trade_date"]]
        assert r["records"] == records
        assert r["distinct_trades"] <= records
        assert abs(r["distinct_trades"] - distinct) <= 0.05 * distinct
