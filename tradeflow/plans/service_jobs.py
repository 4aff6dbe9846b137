"""The long-running services, run over given tables until all is read or published."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow import submit
from tradeflow.operators import batches, records
from tradeflow.plans import batch_jobs, inputs, stream_jobs
from tradeflow.schema import RAW_RECORD
from tradeflow.session import run_folder
from tradeflow.sources import tables
from tradeflow.streaming import feed
from tradeflow.streaming.tables import add_side_totals, write_batch_results


def submit_trade_job(spark: SparkSession, data_dir: str, topic: str = "equity.trades") -> DataFrame:
    """Rows per stored table once the submitted job has read ``topic`` in the micro-batches of the offset log.

    The logged batches are applied together, one write per table, by the code that the running job calls per batch.
    """
    store = submit.chosen_tables(run_folder(spark, "submitted"))
    store.load_ledger(tables.stored_trades(spark, data_dir))
    own = tables.trade_messages(spark, data_dir).where(F.col("topic") == topic)
    parsed = batches.assign_batches(records.parse_for_tables(own), inputs.ranges(spark, data_dir)).persist()
    try:
        write_batch_results(store, parsed)
        add_side_totals(store, parsed, 0)
    finally:
        parsed.unpersist()
    return submit.table_rows(spark, store)


def continuous_trade_feed(spark: SparkSession, data_dir: str, seed: int = 42, rate: float | str = 1, trades: int = 100_000,
                          start: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The records that a feed of ``trades`` trades over the traded symbols has published."""
    root = run_folder(spark, "feed")
    published = os.path.join(root, "topic")
    made = feed.trade_feed(tables.symbols(spark, data_dir), seed, start, rate, trades)
    feed.start_feed(made, published, os.path.join(root, "_checkpoint"), available_now=True).awaitTermination()
    value = F.col("msg_value").cast("string")
    return spark.read.schema(RAW_RECORD).parquet(published).select(
        F.col("msg_offset").alias("seq"), "msg_key", "msg_value",
        *[F.get_json_object(value, f"$.{c}").alias(c) for c in ("trade_date", "trade_time")])


# Reference SQL (DuckDB): the rows of each table by the query that defines its contents.
SUBMIT_TRADE_JOB_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM ({sql})" for name, sql in {
        "stocks": stream_jobs.INGEST_TRADE_STREAM_SQL, "grouped_stocks": stream_jobs.RUNNING_SIDE_AVERAGE_STREAM_SQL,
        "pivoted_stocks": batch_jobs.BATCH_PIVOT_TABLE_SQL, "ranked_stocks": batch_jobs.BATCH_RANK_TABLE_SQL,
        "analytics_stocks": batch_jobs.BATCH_OVERALL_TABLE_SQL, "rollup_stocks": batch_jobs.BATCH_DAILY_AVERAGE_TABLE_SQL}.items())
