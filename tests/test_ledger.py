"""Upsert rules of the ledger and the keyed Parquet store, on hand-built rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tradeflow.operators import ledger
from tradeflow.schema import LEDGER
from tradeflow.sources.store import KeyedTable

ID1 = "11111111-1111-4111-8111-111111111111"
ID2 = "22222222-2222-4222-8222-222222222222"
ID3 = "33333333-3333-4333-8333-333333333333"
DAY = dt.date(2026, 3, 2)
T0 = dt.datetime(2026, 3, 2, 10, 0, 0)

CONFORMED = ("msg_partition int, msg_offset long, broker_ts timestamp, stock string, trade_id string, "
             "price decimal(10,2), quantity int, trade_type string, trade_date date, trade_time string")


def _stored(spark):
    return spark.createDataFrame([
        ("QAX", ID1, Decimal("100.00"), 1, "buy", DAY, "09:00:00"),
        ("QAX", ID2, Decimal("101.00"), 2, "sell", DAY, "09:00:01"),
        ("QAX", ID2, Decimal("101.00"), 2, "sell", DAY, "09:00:01"),  # stored copy
        ("qax", ID1, Decimal("102.00"), 3, "BUY", DAY, None),
    ], LEDGER)


def _records(spark):
    return spark.createDataFrame([
        # a newer version of a stored trade, arriving in two partitions
        (0, 5, T0, "QAX", ID1, Decimal("110.00"), 10, "buy", DAY, "10:00:00"),
        (1, 2, T0 + dt.timedelta(seconds=1), "QAX", ID1, None, None, "sell", DAY, None),
        # the same broker time: the higher partition wins, then the higher offset
        (0, 6, T0, "QAX", ID3, Decimal("120.00"), 1, "buy", DAY, "10:00:00"),
        (1, 0, T0, "QAX", ID3, Decimal("121.00"), 1, "buy", DAY, "10:00:00"),
        (1, 1, T0, "QAX", ID3, Decimal("122.00"), 1, "buy", DAY, "10:00:00"),
        # an exact re-send of a stored row
        (0, 7, T0, "QAX", ID2, Decimal("101.00"), 2, "sell", DAY, "09:00:01"),
    ], CONFORMED)


def test_newest_version_wins_whole(spark):
    out = {(r["stock"], r["trade_id"]): r for r in
           ledger.apply_records(_stored(spark), _records(spark)).collect()}
    assert len(out) == 4
    newest = out[("QAX", ID1)]
    assert (newest["price"], newest["quantity"], newest["trade_type"], newest["trade_time"]) == \
        (None, None, "sell", None)
    assert out[("QAX", ID3)]["price"] == Decimal("122.00")
    assert out[("qax", ID1)]["price"] == Decimal("102.00")
    assert out[("QAX", ID2)]["price"] == Decimal("101.00")


def test_applying_records_twice_changes_nothing(spark):
    once = ledger.apply_records(_stored(spark), _records(spark))
    twice = ledger.apply_records(once, _records(spark).unionByName(_records(spark)))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_changes_and_redeliveries(spark):
    changes = {(r["stock"], r["trade_id"]): (r["change"], r["versions"]) for r in
               ledger.ledger_changes(_stored(spark), _records(spark)).collect()}
    assert changes == {("QAX", ID1): ("updated", 2), ("QAX", ID2): ("unchanged", 1),
                       ("QAX", ID3): ("inserted", 3), ("qax", ID1): ("unchanged", 0)}
    again = {(r["stock"], r["trade_id"]): (r["copies"], r["versions"], r["in_store"]) for r in
             ledger.redelivered(_stored(spark), _records(spark)).collect()}
    assert again == {("QAX", ID1): (2, 2, True), ("QAX", ID2): (1, 1, True),
                     ("QAX", ID3): (3, 3, False)}


def test_keyed_table_upserts_retries_and_compaction(spark):
    table = KeyedTable(os.path.join(tempfile.mkdtemp(prefix="keyed-"), "t"), ("k",))
    schema = "k string, v long, batch_id long"
    table.write_batches(spark.createDataFrame([("a", 1, 0), ("b", 1, 0), ("a", 2, 1)], schema))
    table.write_batch(spark.createDataFrame([("b", 3)], "k string, v long"), 2)
    table.write_batch(spark.createDataFrame([("b", 3)], "k string, v long"), 2)  # a retried batch
    want = {("a", 2), ("b", 3)}
    assert {(r["k"], r["v"]) for r in table.read(spark, ["k", "v"]).collect()} == want
    table.compact(spark)
    assert {(r["k"], r["v"]) for r in table.read(spark, ["k", "v"]).collect()} == want
    table.write_batch(spark.createDataFrame([("c", 4)], "k string, v long"), 3)
    table.compact(spark)
    assert table.versions(spark).count() == 3
    assert {(r["k"], r["v"]) for r in table.read(spark, ["k", "v"]).collect()} == want | {("c", 4)}


def test_compaction_matches_direct_ledger(spark, small_dir):
    from tradeflow.plans import inputs, ledger_jobs
    compacted = ledger_jobs.ledger_compaction(spark, small_dir)
    direct = inputs.the_ledger(spark, small_dir)
    assert compacted.exceptAll(direct).count() == 0
    assert direct.exceptAll(compacted).count() == 0
    assert compacted.groupBy("stock", "trade_id").count().where(F.col("count") > 1).count() == 0
