"""A stream of seven trades in two batches, with every stored table worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tradeflow.operators import records
from tradeflow.schema import LEDGER
from tradeflow.streaming.tables import TradeTables, add_side_totals, write_batch_results

# Made-up trades: the third is sent again at the end, two tie on price and three on time.
TRADES = [
    (0, "AAPL", 1, 100.0, 10, "buy", "2024-01-02", "09:30:00"),
    (0, "AAPL", 2, 110.0, 20, "sell", "2024-01-02", "09:30:01"),
    (0, "MSFT", 3, 150.0, 5, "buy", "2024-01-02", "09:30:02"),
    (0, "AAPL", 4, 150.0, 15, "buy", "2024-01-02", "09:30:02"),
    (1, "AAPL", 5, 120.0, 30, "buy", "2024-01-02", "09:30:02"),
    (1, "MSFT", 6, 200.0, 100, "sell", "2024-01-03", "10:00:00"),
    (1, "MSFT", 3, 150.0, 5, "buy", "2024-01-02", "09:30:02"),
]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    store = TradeTables(str(tmp_path_factory.mktemp("hand-worked")))
    store.load_ledger(spark.createDataFrame([], LEDGER))
    for batch in (0, 1):
        rows = []
        for k, (b, stock, trade, price, quantity, side, day, time) in enumerate(TRADES):
            value = {"stock": stock, "trade_id": f"00000000-0000-4000-8000-{trade:012d}", "price": price,
                     "quantity": quantity, "trade_type": side, "trade_date": day, "trade_time": time}
            if b == batch:
                rows.append((0, k, dt.datetime(2024, 1, 4, 0, 0, k), bytearray(json.dumps(value).encode()), b))
        raw = spark.createDataFrame(
            rows, "msg_partition int, msg_offset long, broker_ts timestamp, msg_value binary, batch_id long")
        parsed = records.parse_records(raw, keep=("msg_value", "batch_id"))
        write_batch_results(store, parsed)
        add_side_totals(store, parsed, batch)
    return store


def _trade(row):
    return int(row["trade_id"][-12:])


def test_ledger_and_side_average(spark, stored):
    assert sorted(map(_trade, stored.read_ledger(spark).collect())) == [1, 2, 3, 4, 5, 6]
    sides = {r["trade_type"]: float(r["price_sum"]) / r["priced"] for r in stored.side_average.read(spark).collect()}
    assert sides == {"buy": 134, "sell": 155}


def test_newest_batch_replaces_pivot_and_day(spark, stored):
    pivot = {r["stock"]: (r["avg_price_buy"], r["avg_price_sell"]) for r in stored.pivot.read(spark).collect()}
    assert pivot == {"AAPL": (120, None), "MSFT": (150, 200)}
    daily = {(str(r["trade_date"]), r["trade_type"]): r["avg_price"] for r in stored.daily.read(spark).collect()}
    assert daily == {("2024-01-02", "buy"): 135, ("2024-01-02", "sell"): 110, ("2024-01-03", "sell"): 200}


def test_longer_rankings_leave_their_tail(spark, stored):
    ranked = {(r["trade_type"], r["rank"]): _trade(r) for r in stored.ranked.read(spark).collect()}
    assert ranked == {("buy", 1): 5, ("buy", 2): 3, ("buy", 3): 4, ("sell", 1): 6}


def test_last_trade_of_a_day_carries_the_batch_mean(spark, stored):
    overall = {(r["trade_type"], str(r["trade_date"])): (_trade(r), round(r["avg_price_overall"], 6))
               for r in stored.overall.read(spark).collect()}
    assert overall == {("buy", "2024-01-02"): (3, 156.666667), ("sell", "2024-01-02"): (2, 127.5),
                       ("sell", "2024-01-03"): (6, 156.666667)}


def test_a_batch_stores_the_last_trade_of_each_side_and_date(spark, stored):
    kept = stored.overall.versions(spark).select("batch_id", "trade_type", F.col("trade_date").cast("string"), "trade_id")
    assert sorted((*row[:3], _trade(row)) for row in kept.collect()) == [
        (0, "buy", "2024-01-02", 4), (0, "sell", "2024-01-02", 2), (1, "buy", "2024-01-02", 3), (1, "sell", "2024-01-03", 6)]


def test_nulls_of_the_last_trade_are_kept(spark, tmp_path):
    # Made-up trades: the last of the day has no price and no time, and comes twice.
    trade = {"stock": "AAPL", "trade_id": "00000000-0000-4000-8000-000000000001", "price": 10.0, "quantity": 1,
             "trade_type": "buy", "trade_date": "2024-01-02", "trade_time": "09:30:00"}
    last = trade | {"price": None, "trade_time": None}
    rows = [(0, k, dt.datetime(2024, 1, 4, 0, 0, k), bytearray(json.dumps(value).encode()), 0)
            for k, value in ((0, trade), (1, last), (1, last))]
    raw = spark.createDataFrame(rows, "msg_partition int, msg_offset long, broker_ts timestamp, msg_value binary, batch_id long")
    store = TradeTables(str(tmp_path))
    write_batch_results(store, records.parse_records(raw, keep=("batch_id",)), outputs=("overall",))
    assert [tuple(r) for r in store.overall.read(spark, ["price", "quantity", "trade_time", "avg_price_overall"]).select(
        "price", "quantity", "trade_time", "avg_price_overall").collect()] == [(None, 1, None, 10.0)]
