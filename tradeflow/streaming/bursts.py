"""Bursts of trading and possible wash trades, found by Spark's own event-time operators.

Both read a stream of first deliveries and go by the time of trade.  A trade that is reported over a
day late, or before it was made, takes no part; that bounds how long Spark must remember the others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow.streaming.bars import second_of

#: Seconds without a trade that end a burst.
PAUSE = 600
#: Greatest distance in seconds between the two sides of a wash trade.
WITHIN = 300
#: A trade arrives at most this many seconds after it was made ...
REPORTED_WITHIN = 86400
#: ... in a micro-batch that may hold records this much older than those of earlier ones.
DISORDER = 3600

BURST = "stock string, burst_start timestamp, burst_end timestamp, trades long, volume long"
WASH_TRADE = ("buy_partition int, buy_offset long, sell_partition int, sell_offset long, stock string, quantity int, buy_id string, "
              "sell_id string, buy_price decimal(10,2), sell_price decimal(10,2), buy_time timestamp, sell_time timestamp")

_MERGE_EARLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def reported_in_time(trades: DataFrame) -> DataFrame:
    """``trades`` that have a time and were reported within a day of it, with that time as ``traded``."""
    traded = F.timestamp_seconds(second_of(F.col("trade_date"), F.col("trade_time")))
    return (trades.where("trade_time is not null").withColumn("traded", traded)
            .where((F.col("broker_ts") >= F.col("traded"))
                   & (F.unix_micros("broker_ts") - F.unix_micros("traded") <= REPORTED_WITHIN * 1_000_000)))


def _watermarked(trades: DataFrame) -> DataFrame:
    return reported_in_time(trades).withWatermark("traded", f"{REPORTED_WITHIN + DISORDER} seconds")


def trading_bursts(trades: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Runs of a stock's trades in which each comes less than ``pause`` seconds after the one before.

    Trade times are whole seconds, so a window that stays open for half a second less than the pause
    joins a trade just before its end and not one at its end.
    """
    window = F.session_window("traded", f"{pause * 1000 - 500} milliseconds")
    return (_watermarked(trades).groupBy("stock", window)
            .agg(F.max("traded").alias("burst_end"), F.count(F.lit(1)).alias("trades"),
                 F.sum(F.coalesce("quantity", F.lit(0))).alias("volume"))
            .select("stock", F.col("session_window.start").alias("burst_start"), "burst_end", "trades", "volume"))


def start_trading_bursts(trades: DataFrame, folder: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Store every burst in ``folder`` once no trade can extend it; open ones stay in the state store.

    Each task joins the trades that it read into bursts before they are shuffled, so a stock with most
    of all trades sends few rows to the task that keeps it.
    """
    spark = trades.sparkSession
    writer = (trading_bursts(trades).writeStream.format("parquet").outputMode("append")
              .option("path", folder).option("checkpointLocation", checkpoint))
    before = spark.conf.get(_MERGE_EARLY)
    spark.conf.set(_MERGE_EARLY, "true")  # a query keeps the settings that it was started with
    try:
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        spark.conf.set(_MERGE_EARLY, before)


def read_bursts(spark: SparkSession, folder: str, checkpoint: str) -> DataFrame:
    """The stored bursts and those still open after the last finished micro-batch."""
    state = spark.read.format("statestore").load(checkpoint)
    value = [F.col("value").getField(name) for name in state.schema["value"].dataType.names]
    window, last, trades, volume = value[-4:]
    still_open = state.select(F.col("key.stock").alias("stock"), window["start"].alias("burst_start"), last.alias("burst_end"),
                              trades.alias("trades"), volume.alias("volume"))
    return spark.read.schema(BURST).parquet(folder).unionByName(still_open)


def wash_trades(buys: DataFrame, sells: DataFrame, within: int = WITHIN) -> DataFrame:
    """Buys and sells of one stock, equal in quantity, at most 5 % apart in price and ``within`` seconds in time.

    ``buys`` and ``sells`` are two readings of the stream of trades.  Spark forgets a trade once
    none can match it any more.  Each trade meets only those of its own stretch of time: a sell is entered under
    the two stretches that can hold its buys.
    """
    span = 2 * within

    def side(trades: DataFrame, kind: str) -> DataFrame:
        own = _watermarked(trades.where((F.col("trade_type") == kind) & F.col("price").isNotNull() & (F.col("quantity") > 0)))
        return own.select("stock", "quantity", F.col("msg_partition").alias(f"{kind}_partition"), F.col("msg_offset").alias(f"{kind}_offset"),
                          F.col("trade_id").alias(f"{kind}_id"), F.col("price").alias(f"{kind}_price"), F.col("traded").alias(f"{kind}_time"))

    def stretch(time: str, shift: int = 0):
        return F.floor((F.unix_seconds(time) + shift) / span)

    buy = side(buys, "buy").withColumn("stretch", stretch("buy_time"))
    sell = side(sells, "sell").withColumn("stretch", F.explode(F.array(stretch("sell_time", -within), stretch("sell_time", within))))
    near = F.expr(f"buy_time >= sell_time - interval {within} seconds and buy_time <= sell_time + interval {within} seconds")
    alike = (F.abs(F.col("buy_price") - F.col("sell_price")) * 20 <= F.abs("buy_price")) & (F.col("buy_id") != F.col("sell_id"))
    b, s = buy.alias("b"), sell.alias("s")
    same = [F.col(f"b.{c}") == F.col(f"s.{c}") for c in ("stock", "quantity", "stretch")]
    return b.join(s, same[0] & same[1] & same[2] & near & alike).select(
        "buy_partition", "buy_offset", "sell_partition", "sell_offset", "b.stock", "b.quantity", "buy_id", "sell_id",
        "buy_price", "sell_price", "buy_time", "sell_time")


def start_wash_trades(buys: DataFrame, sells: DataFrame, folder: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append every pair to ``folder`` as soon as its second trade arrives."""
    writer = (wash_trades(buys, sells).writeStream.format("parquet").outputMode("append")
              .option("path", folder).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
