"""Jobs that follow trades through time: spreads, smoothed prices, realized profit, true averages."""

from __future__ import annotations

import datetime
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators import aggregates, ledger, per_batch, reports, timeline
from tradeflow.plans import batch_jobs, inputs, ledger_jobs, stream_jobs
from tradeflow.schema import SIDES
from tradeflow.session import run_folder
from tradeflow.sources import tables


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.the_ledger(spark, data_dir).where("trade_date is not null and trade_time is not null")


def last_opposite_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buy and sell of the ledger next to the last price on the other side of its stock."""
    return timeline.last_opposite(_timed(spark, data_dir).where(F.col("trade_type").isin(*SIDES)))


LAST_OPPOSITE_PRICE_SQL = inputs.TRADE_INPUTS_SQL + """
, t AS (SELECT * FROM ledger WHERE trade_type IN ('buy', 'sell') AND trade_date IS NOT NULL AND trade_time IS NOT NULL),
o AS (
    SELECT a.stock, a.trade_id, arg_max({'id': b.trade_id, 'price': b.price},
                                        {'d': b.trade_date, 't': b.trade_time, 'i': b.trade_id}) AS r
    FROM t a JOIN t b ON a.stock = b.stock AND a.trade_type <> b.trade_type AND b.price IS NOT NULL
      AND (b.trade_date < a.trade_date OR (b.trade_date = a.trade_date AND b.trade_time <= a.trade_time))
    GROUP BY 1, 2
)
SELECT stock, trade_id, trade_type, price, r.id AS opposite_id, r.price AS opposite_price, price - r.price AS price_gap
FROM t LEFT JOIN o USING (stock, trade_id)
"""


def stock_moving_average(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Every priced ledger trade with the mean price of the last ``n`` trades of its stock."""
    priced = _timed(spark, data_dir).where("price is not null")
    return timeline.moving_average(priced, ["stock"], ["trade_date", "trade_time", "trade_id"], n).select(
        "stock", "trade_id", "trade_date", "trade_time", "price", "trades", "moving_avg")


STOCK_MOVING_AVERAGE_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT stock, trade_id, trade_date, trade_time, price, count(*) OVER w AS trades,
       CAST(sum(price) OVER w AS DOUBLE) / count(*) OVER w AS moving_avg
FROM ledger WHERE price IS NOT NULL AND trade_date IS NOT NULL AND trade_time IS NOT NULL
WINDOW w AS (PARTITION BY stock ORDER BY trade_date, trade_time, trade_id ROWS 19 PRECEDING)
"""


def realized_profit_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per matched buy and sell of each stock, first in, first out."""
    return timeline.matched_shares(_timed(spark, data_dir).where(
        F.col("trade_type").isin(*SIDES) & F.col("price").isNotNull() & (F.col("quantity") > 0)))


REALIZED_PROFIT_FIFO_SQL = inputs.TRADE_INPUTS_SQL + """
, n AS (
    SELECT *, sum(quantity) OVER (PARTITION BY stock, trade_type ORDER BY trade_date, trade_time, trade_id
                                  ROWS UNBOUNDED PRECEDING) AS upto
    FROM ledger WHERE trade_type IN ('buy', 'sell') AND price IS NOT NULL AND quantity > 0
      AND trade_date IS NOT NULL AND trade_time IS NOT NULL
)
SELECT b.stock, b.trade_id AS buy_id, s.trade_id AS sell_id, shares, shares * (s.price - b.price) AS profit
FROM n b JOIN n s ON b.stock = s.stock AND b.trade_type = 'buy' AND s.trade_type = 'sell'
  AND b.upto - b.quantity < s.upto AND s.upto - s.quantity < b.upto,
LATERAL (SELECT CAST(least(b.upto, s.upto) - greatest(b.upto - b.quantity, s.upto - s.quantity) AS BIGINT) AS shares)
"""


def ledger_side_average_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades and mean price per side of the ledger as it stands after every micro-batch.

    Each batch adds its new versions and takes back those that they replace.
    """
    versions = ledger.stored_versions(tables.stored_trades(spark, data_dir)).withColumn("batch_id", F.lit(-1).cast("long"))
    versions = versions.unionByName(ledger.record_versions(inputs.conformed_in_batches(spark, data_dir), extra=("batch_id",)))
    batch_ids = inputs.ranges(spark, data_dir).select("batch_id").distinct().union(spark.range(-1, 0).toDF("batch_id"))
    totals = per_batch.side_total_changes(versions)
    return per_batch.running_side_average(totals, batch_ids).where("batch_id >= 0 and trades > 0")


LEDGER_SIDE_AVERAGE_BY_BATCH_SQL = inputs.TRADE_INPUTS_SQL + """
, held AS (
    SELECT stock, lower(trade_id) AS trade_id, price, trade_type, -1 AS batch_id,
           NULL::TIMESTAMP AS broker_ts, NULL::INTEGER AS msg_partition, NULL::BIGINT AS msg_offset
    FROM stored_trades
    UNION ALL
    SELECT stock, trade_id, price, trade_type, batch_id, broker_ts, msg_partition, msg_offset FROM in_batches
), standing AS (
    SELECT b.batch_id, h.price, h.trade_type
    FROM (SELECT DISTINCT batch_id FROM batch_ranges) b JOIN held h ON h.batch_id <= b.batch_id
    QUALIFY row_number() OVER (PARTITION BY b.batch_id, h.stock, h.trade_id
                               ORDER BY h.batch_id >= 0 DESC, h.broker_ts DESC, h.msg_partition DESC, h.msg_offset DESC) = 1
)
SELECT batch_id, trade_type, count(*) AS trades, CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_price
FROM standing GROUP BY 1, 2
"""


def price_quartiles_any_range(spark: SparkSession, data_dir: str,
                              ranges: Sequence[tuple[datetime.date, datetime.date]] | None = None) -> DataFrame:
    """Price quartiles of every stock in each range of trade dates; by default in every week with trades.

    One summary per stock and day is stored first, and every range is answered from those.
    """
    folder = os.path.join(run_folder(spark, "quartiles"), "daily")
    priced = inputs.the_ledger(spark, data_dir).where("price is not null and trade_date is not null")
    reports.daily_price_sketches(priced).write.parquet(folder)
    stored = spark.read.parquet(folder)
    if ranges is None:
        monday = F.trunc("trade_date", "week")
        asked = stored.select(monday.alias("first_date"), F.date_add(monday, 6).alias("last_date"))
    else:
        asked = spark.createDataFrame(list(ranges), "first_date date, last_date date")
    return reports.quartiles_of_ranges(stored, asked)


def stored_average_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the averages in the stored tables have drifted from those of the ledger."""

    def rows(side: DataFrame, pivot: DataFrame, daily: DataFrame, name: str) -> DataFrame:
        absent = F.lit(None).cast("string")
        parts = [side.select(F.lit("grouped_stocks").alias("table_name"), absent.alias("stock"), absent.alias("trade_date"),
                             "trade_type", "avg_price")]
        parts += [pivot.select(F.lit("pivoted_stocks"), "stock", absent, F.lit(s), f"avg_price_{s}") for s in SIDES]
        parts.append(daily.select(F.lit("rollup_stocks"), absent, "trade_date", "trade_type", "avg_price"))
        return parts[0].union(parts[1]).union(parts[2]).union(parts[3]).withColumnRenamed("avg_price", name)

    store = batch_jobs.replay_batches(spark, data_dir, preview=20, outputs=("ledger", "pivot", "daily"))
    stored = rows(stream_jobs.running_side_average_stream(spark, data_dir), store.pivot.read(spark),
                  store.daily.read(spark), "stored_avg").alias("s")
    held = store.read_ledger(spark).checkpoint(eager=True)  # resolved once for its three averages
    true = rows(aggregates.average_by(held, ["trade_type"]), aggregates.pivot_average(held, ["stock"]),
                aggregates.average_by(ledger_jobs.dated(held), ["trade_date", "trade_type"]), "ledger_avg").alias("l")
    keys = ["table_name", "stock", "trade_date", "trade_type"]
    same = F.lit(True)
    for key in keys:
        same = same & F.col(f"s.{key}").eqNullSafe(F.col(f"l.{key}"))
    drift = F.col("stored_avg") - F.col("ledger_avg")
    return stored.join(true, same, "left").select(
        *[f"s.{key}" for key in keys], "stored_avg", "ledger_avg", F.when(F.abs(drift) < 1e-6, 0.0).otherwise(drift).alias("drift"))


def _averages_sql(side: str, pivot: str, daily: str) -> str:
    return f"""
    SELECT 'grouped_stocks' AS table_name, NULL AS stock, NULL AS trade_date, trade_type, avg_price FROM ({side})
    UNION ALL SELECT 'pivoted_stocks', stock, NULL, 'buy', avg_price_buy FROM ({pivot})
    UNION ALL SELECT 'pivoted_stocks', stock, NULL, 'sell', avg_price_sell FROM ({pivot})
    UNION ALL SELECT 'rollup_stocks', NULL, CAST(trade_date AS VARCHAR), trade_type, avg_price FROM ({daily})
    """


STORED_AVERAGE_AUDIT_SQL = f"""
SELECT s.table_name, s.stock, s.trade_date, s.trade_type, s.avg_price AS stored_avg, l.avg_price AS ledger_avg,
       CASE WHEN abs(s.avg_price - l.avg_price) < 0.000001 THEN 0 ELSE s.avg_price - l.avg_price END AS drift
FROM ({_averages_sql(stream_jobs.RUNNING_SIDE_AVERAGE_STREAM_SQL, batch_jobs.BATCH_PIVOT_TABLE_SQL,
                     batch_jobs.BATCH_DAILY_AVERAGE_TABLE_SQL)}) s
LEFT JOIN ({_averages_sql(ledger_jobs.AVG_BY_SIDE_SQL, ledger_jobs.PIVOT_BY_STOCK_SQL, ledger_jobs.AVG_BY_DATE_SIDE_SQL)}) l
  ON s.table_name = l.table_name AND s.stock IS NOT DISTINCT FROM l.stock
  AND s.trade_date IS NOT DISTINCT FROM l.trade_date AND s.trade_type IS NOT DISTINCT FROM l.trade_type
"""
