"""Per-micro-batch results, computed for many batches at once.

Each function takes conformed valid records carrying ``batch_id`` and returns its
result with ``batch_id`` as a leading key.  Inside a streaming ``foreachBatch`` the
frame holds one batch; over a replayed topic it holds all of them, and the batch id
is just another grouping key, so every batch is computed in one parallel job.
Upserting these rows into a keyed table (newest batch wins per key) gives the table
that sequential per-batch upserts would leave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.dates import date_text
from tradeflow.functions.means import exact_mean, mean_of
from tradeflow.operators.aggregates import average_by, pivot_average
from tradeflow.operators.ledger import VERSION_ORDER, latest_by_key
from tradeflow.operators.ranking import rank_within, with_group_average
from tradeflow.schema import ARRIVAL_ORDER, LEDGER_KEY

TRADE_DETAIL = ("stock", "trade_id", "price", "quantity", "trade_date", "trade_time")


def pivot_by_stock(conformed: DataFrame) -> DataFrame:
    """``(batch_id, stock, avg_price_buy, avg_price_sell)``."""
    return pivot_average(conformed, ["batch_id", "stock"])


def daily_average(conformed: DataFrame) -> DataFrame:
    """``(batch_id, trade_date, trade_type, avg_price)`` with the date as text."""
    return average_by(conformed.withColumn("trade_date", date_text(F.col("trade_date"))),
                      ["batch_id", "trade_date", "trade_type"])


def ranked_by_price(conformed: DataFrame) -> DataFrame:
    """Every record numbered within ``(batch_id, trade_type)`` by price, ties by arrival."""
    return rank_within(conformed, ["batch_id", "trade_type"], ["price", *ARRIVAL_ORDER])


def with_batch_average(conformed: DataFrame) -> DataFrame:
    """Every record with the exact mean price of its whole batch."""
    return with_group_average(conformed, ["batch_id"])


def side_totals(conformed: DataFrame) -> DataFrame:
    """Per batch and side: exact price sum, priced-record count and record count."""
    return conformed.groupBy("batch_id", "trade_type").agg(
        F.sum("price").alias("price_sum"), F.count("price").alias("priced"),
        F.count(F.lit(1)).alias("trades"))


def side_total_changes(versions: DataFrame) -> DataFrame:
    """What each batch adds to the ledger's ``side_totals``: its new versions less those they replace.

    ``versions`` are ledger versions with ``batch_id``; stored rows carry a batch before all others.
    """
    newest = latest_by_key(versions, [*LEDGER_KEY, "batch_id"], VERSION_ORDER, ["price", "trade_type"])
    newest = newest.withColumn("now", F.struct("trade_type", "price"))
    replaced = newest.withColumn("old", F.lag("now").over(Window.partitionBy(*LEDGER_KEY).orderBy("batch_id")))
    changes = replaced.select("batch_id", F.explode(F.array(
        F.struct(F.col("now").alias("v"), F.lit(1).alias("n")),
        F.struct(F.col("old").alias("v"), F.lit(-1).alias("n")))).alias("change")).where("change.v is not null")
    return changes.groupBy("batch_id", F.col("change.v.trade_type").alias("trade_type")).agg(
        F.sum(F.col("change.v.price") * F.col("change.n")).alias("price_sum"),
        F.sum(F.when(F.col("change.v.price").isNotNull(), F.col("change.n"))).alias("priced"),
        F.sum("change.n").alias("trades"))


def running_side_average(totals: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """Running side mean after every batch, from ``side_totals`` and all batch ids.

    A side gets a row for every batch from the first one holding it.  The tables are
    one row per batch and side, so the window over a side stays small.
    """
    first = totals.groupBy("trade_type").agg(F.min("batch_id").alias("_first"))
    grid = batch_ids.join(first, F.col("batch_id") >= F.col("_first")).drop("_first")
    same = (F.col("g.batch_id") == F.col("t.batch_id")) & F.col("g.trade_type").eqNullSafe(F.col("t.trade_type"))
    filled = (grid.alias("g").join(totals.alias("t"), same, "left")
              .select("g.batch_id", "g.trade_type", "t.price_sum", "t.priced", "t.trades"))
    w = (Window.partitionBy("trade_type").orderBy("batch_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return filled.select(
        "batch_id", "trade_type",
        F.coalesce(F.sum("trades").over(w), F.lit(0)).cast("long").alias("trades"),
        mean_of(F.sum("price_sum").over(w), F.sum("priced").over(w)).alias("avg_price"))


__all__ = ["pivot_by_stock", "daily_average", "ranked_by_price", "with_batch_average",
           "side_totals", "running_side_average", "exact_mean"]
