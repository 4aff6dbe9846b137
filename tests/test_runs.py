"""Topics stored as folders, runs started anew, compaction, and failures of single tables."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tradeflow.functions.validation import payload_document
from tradeflow.operators import reports
from tradeflow.plans import inputs, stream_jobs
from tradeflow.sources.store import KeyedTable
from tradeflow.streaming.tables import TradeTables, write_batch_results


def _rows(df):
    return sorted(df.collect(), key=str)


@pytest.fixture(scope="module")
def folder_dir(spark, small_dir):
    """The small data set with its topic as a folder of part files."""
    out = tempfile.mkdtemp(prefix="folder-topic-")
    for name in ("stored_trades", "offset_log", "symbols"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), out)
    (spark.read.parquet(os.path.join(small_dir, "trade_messages.parquet")).repartition(3)
     .write.parquet(os.path.join(out, "trade_messages.parquet")))
    return out


@pytest.mark.parametrize("job", [stream_jobs.ingest_trade_stream, stream_jobs.running_side_average_stream])
def test_topic_folder_gives_the_rows_of_a_topic_file(spark, small_dir, folder_dir, job):
    assert _rows(job(spark, folder_dir)) == _rows(job(spark, small_dir))


def test_later_run_replaces_rows_whatever_its_batch_numbers(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="runs-"), "t")
    first, anew = KeyedTable(path, ("k",)), KeyedTable(path, ("k",), run=1)
    first.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), 9)
    first.compact(spark)
    anew.write_batch(spark.createDataFrame([("a", 2), ("c", 2)], "k string, v int"), 0)
    assert _rows(anew.read(spark, ["k", "v"])) == [("a", 2), ("b", 1), ("c", 2)]
    anew.compact(spark)
    assert _rows(anew.read(spark, ["k", "v"])) == [("a", 2), ("b", 1), ("c", 2)]


def test_a_failed_write_leaves_the_other_tables(spark, small_dir, capsys):
    store = TradeTables(tempfile.mkdtemp(prefix="failing-"))
    store.pivot.write_batches = lambda df: 1 / 0
    parsed = inputs.parsed_in_batches(spark, small_dir).where("batch_id < 2")
    write_batch_results(store, parsed, preview=2, outputs=("pivot", "daily"), on_error="continue")
    assert store.daily.read(spark).count() > 0
    shown = capsys.readouterr()
    assert "ZeroDivisionError" in shown.err and "batch 0: " in shown.out and "batch 1: " in shown.out


def test_correlation_of_a_constant_is_null(spark):
    rows = spark.range(0, 50, 1, 3).select(F.lit(100.14).cast("decimal(10,2)").alias("price"),
                                           F.col("id").cast("int").alias("quantity"))
    assert reports.price_quantity_corr(rows).first() == (50, None)
    swapped = rows.select(F.col("quantity").cast("decimal(10,2)").alias("price"), F.lit(7).alias("quantity"))
    assert reports.price_quantity_corr(swapped).first() == (50, None)


@pytest.mark.parametrize("text,valid", [  # made-up payloads
    ('{"a":1}', True), ('{"a":1},0] {}', False), ('{"a":1} {}', False), ('{"a":1},"x"] {}', False), (' {"a":[1]} ', True)])
def test_only_one_object_is_a_document(spark, text, valid):
    row = spark.createDataFrame([(bytearray(text, "utf-8"),)], "v binary")
    assert row.select(payload_document(F.col("v")).isNotNull()).first()[0] is valid


def test_published_ledger_arrives_whole(spark, small_dir):
    got = stream_jobs.publish_and_consume(spark, small_dir)
    stored = spark.read.parquet(os.path.join(small_dir, "stored_trades.parquet")).where(
        "trade_type is not null and trade_date is not null")
    want = stored.select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_restart_restores_the_running_side_average(spark, small_dir):
    store = stream_jobs.resume_tables(spark, small_dir)
    mean = F.col("price_sum").cast("double") / F.col("priced")
    got = store.side_average.read(spark).select("trade_type", F.round(mean, 9))
    want = stream_jobs.running_side_average_stream(spark, small_dir).select("trade_type", F.round("avg_price", 9))
    assert _rows(got) == _rows(want)
