"""Timeline operators on hand-built trades with blocks of a few rows, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradeflow.operators import aggregates, reports, timeline
from tradeflow.plans import timeline_jobs
from tradeflow.streaming import bars, deliveries

LEDGER = "stock string, trade_id string, price decimal(10,2), quantity int, trade_type string, trade_date date, trade_time string"


def _trades(seed, n=300):
    draw, day = random.Random(seed), dt.date(2026, 3, 2)
    return [(draw.choice("AAAB"), f"{k:04}", Decimal(draw.randrange(10000, 20000)) / 100 if draw.random() > 0.1 else None,
             draw.randrange(1, 9), draw.choice(["buy", "sell"]), day + dt.timedelta(draw.randrange(3)), f"10:00:{draw.randrange(12):02}")
            for k in range(n)]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(timeline, "BLOCK", 7)
    monkeypatch.setattr(timeline.running, "__defaults__", (7,))


def test_last_opposite_trade_crosses_blocks_and_seconds(spark, small_blocks):
    rows = _trades(1)
    got = {(r.stock, r.trade_id): r for r in timeline.last_opposite(spark.createDataFrame(rows, LEDGER)).collect()}
    assert len(got) == len(rows)
    for s, i, price, _, side, day, at in rows:
        other = max((r for r in rows if r[0] == s and r[4] != side and r[2] is not None and (r[5], r[6]) <= (day, at)),
                    key=lambda r: (r[5], r[6], r[1]), default=None)
        r = got[s, i]
        assert (r.opposite_id, r.opposite_price) == ((other[1], other[2]) if other else (None, None))
        assert r.price_gap == (price - other[2] if other and price is not None else None)


@pytest.mark.parametrize("n", [1, 5, 20])
def test_moving_mean_borrows_rows_of_the_block_before(spark, n):
    rows = [r for r in _trades(2) if r[2] is not None]
    frame = spark.createDataFrame(rows, LEDGER)
    got = {(r.stock, r.trade_id): r for r in timeline.moving_average(frame, ["stock"], ["trade_date", "trade_time", "trade_id"], n, size=7).collect()}
    for stock in "AB":
        line = sorted((r for r in rows if r[0] == stock), key=lambda r: (r[5], r[6], r[1]))
        for k, row in enumerate(line):
            last = [r[2] for r in line[max(0, k - n + 1):k + 1]]
            r = got[stock, row[1]]
            assert r.trades == len(last) and r.moving_avg == pytest.approx(float(sum(last)) / len(last), rel=1e-12)


def test_matched_shares_equal_matching_one_by_one(spark, small_blocks):
    rows = [r for r in _trades(3, 120) if r[2] is not None]
    want = {}
    for stock in "AB":
        sides = [[r for r in sorted(rows, key=lambda r: (r[5], r[6], r[1])) if r[0] == stock and r[4] == side for _ in range(r[3])]
                 for side in ("buy", "sell")]
        for buy, sell in zip(*sides):
            shares, profit = want.get((stock, buy[1], sell[1]), (0, 0))
            want[stock, buy[1], sell[1]] = shares + 1, profit + sell[2] - buy[2]
    got = {(r.stock, r.buy_id, r.sell_id): (r.shares, r.profit) for r in timeline.matched_shares(spark.createDataFrame(rows, LEDGER)).collect()}
    assert got == want


def test_quartiles_of_any_range_are_within_the_stated_rank(spark, small_dir):
    rows = timeline_jobs.price_quartiles_any_range(spark, small_dir, [(dt.date(2026, 3, 1), dt.date(2026, 3, 20))]).collect()
    ledger = timeline_jobs.inputs.the_ledger(spark, small_dir).where("price is not null and trade_date between '2026-03-01' and '2026-03-20'")
    prices = {r.stock: sorted(r.p) for r in ledger.groupBy("stock").agg(F.collect_list("price").alias("p")).collect()}
    assert {r.stock for r in rows} == set(prices)
    for r in rows:
        own = prices[r.stock]
        assert r.n == len(own)
        for share, price in ((0.25, r.q1), (0.5, r["median"]), (0.75, r.q3)):
            ranks = [k + 1 for k, p in enumerate(own) if p == price]
            assert min(abs(k - share * len(own)) for k in ranks) <= max(1, 0.02 * len(own))


def test_totals_of_an_empty_ledger_have_one_root(spark):
    empty = spark.createDataFrame([], LEDGER)
    for tree in (aggregates.rollup_average(empty, ["trade_date", "trade_type"]), aggregates.cube_average(empty, ["trade_date", "trade_type"]),
                 reports.quantity_hierarchy(empty), reports.price_hierarchy(empty)):
        assert [r.level for r in tree.collect()] == [3]


def test_bars_close_while_the_stream_goes_on(spark, tmp_path):
    day, start = dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)
    # Minutes after 10:00 of trade and of arrival, and the price in whole units.
    sent = [(5, 5, 3), (2, 6, 7), (5, 7, 4), (700, 8, 1), (20, 80, 5), (14, 76, 9), (1, 75, 6), (300, 300, 2), (3, 301, 8), (640, 640, 2)]
    for k, (minute, arrival, price) in enumerate(sent):
        row = (0, k, start + dt.timedelta(minutes=arrival), "A", str(k), Decimal(price), k or None, "buy", day, f"{10 + minute // 60}:{minute % 60:02}:00")
        spark.createDataFrame([row], deliveries.DELIVERY).coalesce(1).write.mode("append").parquet(f"{tmp_path}/trades")
        if k in (4, len(sent) - 1):
            trades = spark.readStream.schema(deliveries.DELIVERY).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/trades")
            bars.start_price_bars(trades, f"{tmp_path}/bars", f"{tmp_path}/check", available_now=True).awaitTermination()
    stored = spark.read.schema(bars.STORED).parquet(f"{tmp_path}/bars")
    assert {r.bar for r in stored.where("final").collect()} >= {int(start.timestamp()), int(start.timestamp()) + 900}
    got = {int((r.bar_start.astimezone(dt.timezone.utc) - start).total_seconds() // 60): tuple(r)[2:] for r in bars.read_bars(stored).collect()}
    assert got == {0: (4, 9, 6, 7, 3, 4, 2), 15: (1, 4, 5, 5, 5, 5, 0), 300: (1, 7, 2, 2, 2, 2, 0), 630: (1, 9, 2, 2, 2, 2, 0),
                   690: (1, 3, 1, 1, 1, 1, 0)}
