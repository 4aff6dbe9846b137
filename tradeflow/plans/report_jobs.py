"""Chart datasets read from the stored result tables, and the dashboard refresh."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators import reports
from tradeflow.plans import batch_jobs
from tradeflow.plans.batch_jobs import RANK_TABLE_COLUMNS
from tradeflow.session import run_folder
from tradeflow.streaming.jobs import running_means


def price_quantity_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter points of the stored rank table with their multiplicity."""
    return reports.point_counts(batch_jobs.batch_rank_table(spark, data_dir))


def buy_sell_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored pivot table as two long-form series per stock."""
    return reports.long_series(batch_jobs.batch_pivot_table(spark, data_dir), ["stock"])


def buy_sell_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored pivot table as two stacked series per stock."""
    return reports.stacked_series(batch_jobs.batch_pivot_table(spark, data_dir), ["stock"])


def side_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each side's share of the summed overall means in the stored overall table."""
    return reports.side_share(batch_jobs.batch_overall_table(spark, data_dir))


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every dashboard dataset in one run; return ``(dataset, rows)`` per dataset.

    The stored tables, the ledger among them, are built once from one reading of the topic, and
    the ledger is persisted; each dataset is written as Parquet under a fresh report folder.
    """
    store = batch_jobs.replay_batches(spark, data_dir, outputs=("ledger", "pivot", "ranked", "overall", "side_average"))
    ledger = store.read_ledger(spark).persist()
    pivot = store.pivot.read(spark, ["stock", "avg_price_buy", "avg_price_sell"])
    ranked = store.ranked.read(spark, RANK_TABLE_COLUMNS)
    overall = store.overall.read(spark, ["trade_type", "trade_date", "avg_price_overall"])
    datasets = {
        "price_total_by_date_side": reports.price_total_by_date_side(ledger),
        "side_avg_series": running_means(store.side_average, spark, ["trade_type"]).orderBy("trade_type"),
        "price_quantity_points": reports.point_counts(ranked),
        "buy_sell_stacked": reports.stacked_series(pivot, ["stock"]),
        "side_share": reports.side_share(overall),
        "quantity_histogram": reports.quantity_histogram(ledger),
        "price_box": reports.price_box(ledger),
        "price_quantity_grid": reports.price_quantity_grid(ledger),
        "price_quantity_corr": reports.price_quantity_corr(ledger),
        "buy_sell_series": reports.long_series(pivot, ["stock"]),
        "ohlc": reports.ohlc(ledger),
        "quantity_hierarchy": reports.quantity_hierarchy(ledger),
        "price_hierarchy": reports.price_hierarchy(ledger),
        "price_density": reports.price_density(ledger),
    }
    folder = run_folder(spark, "reports")
    out = None
    try:
        for name, df in datasets.items():
            path = os.path.join(folder, name)
            df.write.parquet(path)
            part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("dataset"), "rows")
            out = part if out is None else out.unionByName(part)
    finally:
        ledger.unpersist()
    return out


# Reference SQL (DuckDB) for the chart datasets read from the stored tables.

PRICE_QUANTITY_POINTS_SQL = batch_jobs.PER_BATCH_TABLES_SQL + """
SELECT trade_type, quantity, price, count(*) AS n FROM rank_table GROUP BY ALL
"""

BUY_SELL_SERIES_SQL = batch_jobs.PER_BATCH_TABLES_SQL + """
SELECT stock, series, value FROM pivot_table
UNPIVOT INCLUDE NULLS (value FOR series IN (avg_price_buy, avg_price_sell))
"""

BUY_SELL_STACKED_SQL = batch_jobs.PER_BATCH_TABLES_SQL + """
SELECT stock, 'avg_price_buy' AS series, avg_price_buy AS value, coalesce(avg_price_buy, 0) AS stacked
FROM pivot_table
UNION ALL
SELECT stock, 'avg_price_sell', avg_price_sell, coalesce(avg_price_buy, 0) + coalesce(avg_price_sell, 0)
FROM pivot_table
"""

SIDE_SHARE_SQL = batch_jobs.PER_BATCH_TABLES_SQL + """
SELECT trade_type, total, total / nullif(sum(total) OVER (), 0) AS share FROM (
    SELECT trade_type, sum(avg_price_overall) AS total FROM overall_table GROUP BY trade_type)
"""
