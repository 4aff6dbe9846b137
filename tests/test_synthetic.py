"""Seeded trade generation, JSON encoding and publishing round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tradeflow.functions import synthetic
from tradeflow.operators import ledger, records
from tradeflow.sources import publish, tables


def _generate(spark, small_dir, n, seed, parts):
    ids = spark.range(0, n, 1, parts).select(F.col("id").alias("seq"))
    return synthetic.generate_trades(ids, tables.symbols(spark, small_dir), seed)


def test_same_rows_however_split(spark, small_dir):
    a = _generate(spark, small_dir, 2000, 5, 1)
    b = _generate(spark, small_dir, 2000, 5, 9)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = _generate(spark, small_dir, 2000, 6, 3)
    assert a.join(c, ["seq", "trade_id"]).count() == 0


def test_domains_and_validity(spark, small_dir):
    df = _generate(spark, small_dir, 5000, 42, 4)
    traded = {r["symbol"] for r in tables.symbols(spark, small_dir).where("traded").collect()}
    rows = df.collect()
    assert len(rows) == 5000 and len({r["trade_id"] for r in rows}) == 5000
    assert {r["stock"] for r in rows} <= traded
    assert all(100 <= r["price"] <= 200 and 1 <= r["quantity"] <= 100 for r in rows)
    assert {r["trade_type"] for r in rows} == {"buy", "sell"}
    for r in rows[:200]:
        dt.datetime.strptime(r["trade_date"] + " " + r["trade_time"], "%Y-%m-%d %H:%M:%S")
        assert r["trade_id"][14] == "4" and r["trade_id"][19] in "89ab"
    encoded = _as_records(spark, df)
    parsed = records.parse_records(encoded)
    assert parsed.where("reject_reason is not null").count() == 0


def _as_records(spark, trades):
    published = publish.trade_records(trades.withColumn("trade_date", F.to_date("trade_date")))
    return published.select(F.lit(0).alias("msg_partition"),
                            F.monotonically_increasing_id().alias("msg_offset"),
                            F.lit("t").alias("topic"), "msg_key", "msg_value",
                            F.current_timestamp().alias("broker_ts"))


def test_publish_then_ingest_gives_back_the_stored_rows(spark, small_dir):
    stored = tables.stored_trades(spark, small_dir)
    published = publish.trade_records(stored)
    assert published.where("msg_key is not null").count() == 0
    folder = os.path.join(tempfile.mkdtemp(prefix="publish-"), "topic")
    publish.write_json_lines(published, folder)
    lines = spark.read.text(folder).select(F.encode("value", "UTF-8").alias("msg_value"))
    raw = lines.select(F.lit(0).alias("msg_partition"), F.monotonically_increasing_id().alias("msg_offset"),
                       F.lit("t").alias("topic"), F.lit(None).cast("binary").alias("msg_key"), "msg_value",
                       F.current_timestamp().alias("broker_ts"))
    assert raw.count() == stored.count()
    conformed = records.conform(records.valid_records(records.parse_records(raw)))
    empty = spark.createDataFrame([], stored.schema)
    rebuilt = ledger.apply_records(empty, conformed)
    keyed = stored.where("stock is not null and trade_id is not null and trade_type is not null "
                         "and trade_date is not null").dropDuplicates()
    assert rebuilt.exceptAll(keyed).count() == 0 and keyed.exceptAll(rebuilt).count() == 0
