"""Jobs over the ledger: stored trades with every valid topic record upserted."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.dates import date_text
from tradeflow.operators import aggregates, ledger, quality, ranking, reports
from tradeflow.plans import batch_jobs, inputs
from tradeflow.schema import LEDGER_COLUMNS
from tradeflow.session import run_folder
from tradeflow.sources import tables
from tradeflow.streaming.tables import TradeTables, release_quarantined


def avg_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per side over the ledger, each trade counted once."""
    return aggregates.average_by(inputs.the_ledger(spark, data_dir), ["trade_type"])


def pivot_by_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time mean buy and sell price per stock."""
    return aggregates.pivot_average(inputs.the_ledger(spark, data_dir), ["stock"])


def dated(trades: DataFrame) -> DataFrame:
    """The ``trades`` with a date, which is written as text."""
    led = trades.where(F.col("trade_date").isNotNull())
    return led.withColumn("trade_date", date_text(F.col("trade_date")))


def _dated_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return dated(inputs.the_ledger(spark, data_dir))


def avg_by_date_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time mean price per trade date and side."""
    return aggregates.average_by(_dated_ledger(spark, data_dir), ["trade_date", "trade_type"])


def rollup_date_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per date and side, per date, and overall (levels 0, 1, 3)."""
    return aggregates.rollup_average(_dated_ledger(spark, data_dir), ["trade_date", "trade_type"]).select(
        "trade_date", "trade_type", "level", "avg_price")


def cube_date_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price for every combination of date and side subtotals (levels 0 to 3)."""
    return aggregates.cube_average(_dated_ledger(spark, data_dir), ["trade_date", "trade_type"]).select(
        "trade_date", "trade_type", "level", "avg_price")


def rank_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger trade numbered within its side from cheapest up."""
    return ranking.rank_within(inputs.the_ledger(spark, data_dir), ["trade_type"],
                               ["price", "trade_id", "stock"])


def cheapest_trades_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` cheapest priced ledger trades of each side, ranked."""
    priced = inputs.the_ledger(spark, data_dir).where(F.col("price").isNotNull())
    top = ranking.top_k(priced, ["trade_type"], ["price", "trade_id", "stock"], k)
    return top.select("trade_type", "rank", "stock", "trade_id", "price", "quantity",
                      "trade_date", "trade_time")


def overall_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger trade with the mean price of the whole ledger."""
    return ranking.with_group_average(inputs.the_ledger(spark, data_dir))


def ledger_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger key classified as inserted, updated or unchanged by the topic."""
    return ledger.ledger_changes(tables.stored_trades(spark, data_dir), inputs.conformed(spark, data_dir))


def redelivered_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades delivered more than once, with copy and version counts."""
    return ledger.redelivered(tables.stored_trades(spark, data_dir), inputs.conformed(spark, data_dir))


def _ledger_in_batches(spark: SparkSession, data_dir: str, job: str) -> TradeTables:
    """The ledger stored as the upserts of every batch."""
    store = TradeTables(run_folder(spark, job))
    store.load_ledger(tables.stored_trades(spark, data_dir))
    conformed = inputs.conformed_in_batches(spark, data_dir)
    store.ledger.write_batches(ledger.record_versions(conformed, extra=("batch_id",)))
    return store


def ledger_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ledger as per-batch upserts, compact it, and read the compacted table."""
    store = _ledger_in_batches(spark, data_dir, "ledger-compaction")
    store.ledger.compact(spark)
    return store.read_ledger(spark)


def ledger_as_of_batch(spark: SparkSession, data_dir: str, batch: int | None = None) -> DataFrame:
    """The ledger after ``batch`` (the last committed one by default), from its stored history."""
    store = _ledger_in_batches(spark, data_dir, "ledger-history")
    if batch is None:
        last = tables.offset_log(spark, data_dir).where("committed").agg(F.max("batch_id")).first()[0]
        batch = -1 if last is None else last
    return store.ledger.read(spark, LEDGER_COLUMNS, through=batch)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger once quarantined records with numbers sent as text are let in after all."""
    store = batch_jobs.replay_batches(spark, data_dir, outputs=("quarantine", "ledger"))
    release_quarantined(store, spark)
    return store.read_ledger(spark)


def repair_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger with misspelt tickers put under their listed symbol and equal trades merged."""
    return ledger.repair_tickers(tables.stored_trades(spark, data_dir), inputs.conformed(spark, data_dir),
                                 tables.symbols(spark, data_dir))


# Report datasets over the ledger.

def price_total_by_date_side(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_total_by_date_side(inputs.the_ledger(spark, data_dir))


def quantity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quantity_histogram(inputs.the_ledger(spark, data_dir))


def price_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_box(inputs.the_ledger(spark, data_dir))


def price_box_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_box_approx(inputs.the_ledger(spark, data_dir))


def price_quantity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_quantity_grid(inputs.the_ledger(spark, data_dir))


def price_quantity_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_quantity_corr(inputs.the_ledger(spark, data_dir))


def buy_sell_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.buy_sell_daily(inputs.the_ledger(spark, data_dir))


def ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ohlc(inputs.the_ledger(spark, data_dir))


def quantity_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quantity_hierarchy(inputs.the_ledger(spark, data_dir))


def price_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_hierarchy(inputs.the_ledger(spark, data_dir))


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_density(inputs.the_ledger(spark, data_dir))


def approx_price_quartiles_by_stock_day(spark: SparkSession, data_dir: str) -> DataFrame:
    known = inputs.the_ledger(spark, data_dir).where(
        F.col("price").isNotNull() & F.col("trade_date").isNotNull())
    return reports.approx_quartiles_by(known, ["stock", "trade_date"])


# Stream quality over the raw records.

def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reject_summary(inputs.parsed(spark, data_dir))


def late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_trades(inputs.conformed(spark, data_dir))


def distinct_trades_by_date_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_trades_by_date(inputs.conformed(spark, data_dir))




def side_vwap_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity-weighted mean price per trade date and side, next to the plain mean."""
    return reports.vwap_by(inputs.the_ledger(spark, data_dir).where(F.col("trade_date").isNotNull())
                           .withColumn("trade_date", date_text(F.col("trade_date"))), ["trade_date", "trade_type"])


def net_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares bought minus shares sold per stock and trade date, with the running total."""
    return reports.net_order_flow(inputs.the_ledger(spark, data_dir))


def stock_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of the closing price from each stock's previous trade date."""
    return reports.daily_returns(reports.ohlc(inputs.the_ledger(spark, data_dir)))


# Reference SQL (DuckDB) for the jobs above: the shared trade inputs prefix followed by
# each job's own query.  ``mean`` below is the exact decimal sum over the count.

LEDGER_COMPACTION_SQL = inputs.TRADE_INPUTS_SQL + "SELECT * FROM ledger"

LEDGER_AS_OF_BATCH_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT stock, trade_id, price, quantity, trade_type, trade_date, trade_time FROM (
    SELECT *, row_number() OVER (PARTITION BY stock, trade_id
                                 ORDER BY src DESC, broker_ts DESC, msg_partition DESC, msg_offset DESC) AS rn
    FROM (SELECT * FROM versions WHERE src = 0
          UNION ALL
          SELECT stock, trade_id, price, quantity, trade_type, trade_date, trade_time, 1, broker_ts, msg_partition,
                 msg_offset
          FROM in_batches WHERE batch_id <= (SELECT max(batch_id) FROM offset_log WHERE committed)))
WHERE rn = 1
"""

# The ledger as if numbers had never been put in quotes.
QUARANTINE_REPLAY_SQL = inputs.TRADE_INPUTS_SQL.replace("try(decode(msg_value)) AS txt", r"""
    regexp_replace(try(decode(msg_value)),
        '"(price|quantity)"(\s*:\s*)"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"', '"\1"\2\3', 'g') AS txt
""") + "SELECT * FROM ledger"

REPAIR_TICKERS_SQL = inputs.TRADE_INPUTS_SQL + r"""
, names AS (SELECT DISTINCT symbol FROM symbols)
, cleaned AS (
    SELECT *, regexp_replace(upper(array_to_string(list_transform(string_split(stock, ''), lambda c:
                  CASE WHEN unicode(c) BETWEEN 65281 AND 65374 THEN chr(unicode(c) - 65248) ELSE c END), '')),
              '^[\s\x{A0}\x{3000}]+|[\s\x{A0}\x{3000}]+$', '', 'g') AS clean
    FROM versions
), named AS (
    SELECT c.*, coalesce(own.symbol, meant.symbol) AS symbol, own.symbol IS NULL AS respelt
    FROM cleaned c LEFT JOIN names own ON c.stock = own.symbol LEFT JOIN names meant ON c.clean = meant.symbol
)
SELECT coalesce(symbol, stock) AS stock, trade_id, price, quantity, trade_type, trade_date, trade_time,
       symbol IS NOT NULL AS listed
FROM named
QUALIFY row_number() OVER (PARTITION BY coalesce(symbol, stock), trade_id
                           ORDER BY src DESC, broker_ts DESC, msg_partition DESC, msg_offset DESC, respelt, stock) = 1
"""

AVG_BY_SIDE_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT trade_type, CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_price
FROM ledger GROUP BY trade_type
"""

PIVOT_BY_STOCK_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT stock,
       CAST(sum(price) FILTER (WHERE trade_type = 'buy') AS DOUBLE)
         / nullif(count(price) FILTER (WHERE trade_type = 'buy'), 0) AS avg_price_buy,
       CAST(sum(price) FILTER (WHERE trade_type = 'sell') AS DOUBLE)
         / nullif(count(price) FILTER (WHERE trade_type = 'sell'), 0) AS avg_price_sell
FROM ledger GROUP BY stock
"""

AVG_BY_DATE_SIDE_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT strftime(trade_date, '%Y-%m-%d') AS trade_date, trade_type,
       CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_price
FROM ledger WHERE trade_date IS NOT NULL GROUP BY 1, 2
"""

ROLLUP_DATE_SIDE_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT d AS trade_date, trade_type, CAST(grouping(d, trade_type) AS INTEGER) AS level,
       CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_price
FROM (SELECT strftime(trade_date, '%Y-%m-%d') AS d, trade_type, price FROM ledger
      WHERE trade_date IS NOT NULL)
GROUP BY ROLLUP (d, trade_type)
"""

CUBE_DATE_SIDE_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT d AS trade_date, trade_type, CAST(grouping(d, trade_type) AS INTEGER) AS level,
       CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_price
FROM (SELECT strftime(trade_date, '%Y-%m-%d') AS d, trade_type, price FROM ledger
      WHERE trade_date IS NOT NULL)
GROUP BY CUBE (d, trade_type)
"""

RANK_BY_PRICE_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT *, CAST(row_number() OVER (PARTITION BY trade_type
                                  ORDER BY price ASC NULLS FIRST, trade_id, stock) AS INTEGER) AS rank
FROM ledger
"""

CHEAPEST_TRADES_TOPK_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT trade_type, rank, stock, trade_id, price, quantity, trade_date, trade_time FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY trade_type ORDER BY price, trade_id, stock) AS INTEGER)
              AS rank
    FROM ledger WHERE price IS NOT NULL)
WHERE rank <= 10
"""

OVERALL_AVG_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT *, (SELECT CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) FROM ledger) AS avg_price_overall
FROM ledger
"""

LEDGER_CHANGES_SQL = inputs.TRADE_INPUTS_SQL + """
, stored AS (
    SELECT stock, lower(trade_id) AS trade_id, any_value(price) AS price, any_value(quantity) AS quantity,
           any_value(trade_type) AS trade_type, any_value(trade_date) AS trade_date,
           any_value(trade_time) AS trade_time
    FROM stored_trades GROUP BY 1, 2
), newest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stock, trade_id
                                                ORDER BY broker_ts DESC, msg_partition DESC,
                                                         msg_offset DESC) AS rn,
                          count(*) OVER (PARTITION BY stock, trade_id) AS copies
                   FROM valid) WHERE rn = 1
)
SELECT coalesce(n.stock, s.stock) AS stock, coalesce(n.trade_id, s.trade_id) AS trade_id,
       CASE WHEN s.trade_id IS NULL THEN 'inserted'
            WHEN n.trade_id IS NOT NULL AND (n.price IS DISTINCT FROM s.price
                 OR n.quantity IS DISTINCT FROM s.quantity OR n.trade_type IS DISTINCT FROM s.trade_type
                 OR n.trade_date IS DISTINCT FROM s.trade_date OR n.trade_time IS DISTINCT FROM s.trade_time)
              THEN 'updated'
            ELSE 'unchanged' END AS change,
       coalesce(n.copies, 0) AS versions
FROM newest n FULL OUTER JOIN stored s ON n.stock = s.stock AND n.trade_id = s.trade_id
"""

REDELIVERED_TRADES_SQL = inputs.TRADE_INPUTS_SQL + """
, stored AS (SELECT DISTINCT stock, lower(trade_id) AS trade_id FROM stored_trades)
SELECT v.stock, v.trade_id, count(*) AS copies,
       count(DISTINCT {'p': price, 'q': quantity, 's': trade_type, 'd': trade_date, 't': trade_time})
         AS versions,
       min(broker_ts) AS first_ts, max(broker_ts) AS last_ts,
       bool_or(s.trade_id IS NOT NULL) AS in_store
FROM valid v LEFT JOIN stored s ON v.stock = s.stock AND v.trade_id = s.trade_id
GROUP BY v.stock, v.trade_id
HAVING count(*) >= 2 OR bool_or(s.trade_id IS NOT NULL)
"""

PRICE_TOTAL_BY_DATE_SIDE_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT trade_date, trade_type, count(*) AS trades, sum(price) AS total_price
FROM ledger GROUP BY trade_date, trade_type
"""

QUANTITY_HISTOGRAM_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT bin, 1 + bin * 10 AS lo, 1 + bin * 10 + 9 AS hi, count(*) AS n
FROM (SELECT CAST(floor((quantity - 1) / 10) AS BIGINT) AS bin FROM ledger WHERE quantity IS NOT NULL)
GROUP BY bin
"""

PRICE_QUANTITY_GRID_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT CAST(least(floor((price - 100) / 10), 9) AS INTEGER) AS price_bin,
       CAST(floor((quantity - 1) / 10) AS INTEGER) AS quantity_bin, count(*) AS n
FROM ledger WHERE price BETWEEN 100 AND 200 AND quantity BETWEEN 1 AND 100
GROUP BY 1, 2
"""

PRICE_QUANTITY_CORR_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_pop(CAST(price AS DOUBLE)) > 0 AND stddev_pop(quantity) > 0
            THEN covar_pop(CAST(price AS DOUBLE), quantity)
                 / (stddev_pop(CAST(price AS DOUBLE)) * stddev_pop(quantity)) END AS corr
FROM ledger WHERE price IS NOT NULL AND quantity IS NOT NULL
"""

BUY_SELL_DAILY_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT trade_date, series, value FROM (
    SELECT trade_date,
           CAST(sum(price) FILTER (WHERE trade_type = 'buy') AS DOUBLE)
             / nullif(count(price) FILTER (WHERE trade_type = 'buy'), 0) AS avg_price_buy,
           CAST(sum(price) FILTER (WHERE trade_type = 'sell') AS DOUBLE)
             / nullif(count(price) FILTER (WHERE trade_type = 'sell'), 0) AS avg_price_sell
    FROM ledger WHERE trade_date IS NOT NULL GROUP BY trade_date)
UNPIVOT INCLUDE NULLS (value FOR series IN (avg_price_buy, avg_price_sell))
"""

OHLC_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT stock, trade_date, count(*) AS trades,
       max(price) FILTER (WHERE first_rn = 1) AS open_price, max(price) AS high_price,
       min(price) AS low_price, max(price) FILTER (WHERE last_rn = 1) AS close_price
FROM (SELECT *, row_number() OVER (PARTITION BY stock, trade_date ORDER BY trade_time, trade_id) AS first_rn,
             row_number() OVER (PARTITION BY stock, trade_date ORDER BY trade_time DESC, trade_id DESC) AS last_rn
      FROM ledger
      WHERE stock IS NOT NULL AND trade_date IS NOT NULL AND trade_time IS NOT NULL AND price IS NOT NULL)
GROUP BY stock, trade_date
"""

QUANTITY_HIERARCHY_SQL = inputs.TRADE_INPUTS_SQL + """
, tree AS (
    SELECT trade_type, stock, CAST(grouping(trade_type, stock) AS INTEGER) AS level,
           sum(quantity) AS quantity
    FROM ledger GROUP BY ROLLUP (trade_type, stock)
)
SELECT c.trade_type, c.stock, c.level, CAST(c.quantity AS BIGINT) AS quantity,
       CAST(c.quantity AS DOUBLE) / nullif(p.quantity, 0) AS share_of_parent
FROM tree c LEFT JOIN tree p
  ON (c.level = 0 AND p.level = 1 AND c.trade_type IS NOT DISTINCT FROM p.trade_type)
  OR (c.level = 1 AND p.level = 3)
"""

PRICE_HIERARCHY_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT trade_type, stock, CAST(grouping(trade_type, stock) AS INTEGER) AS level, count(*) AS trades,
       CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_price
FROM ledger GROUP BY ROLLUP (trade_type, stock)
"""

PRICE_BOX_SQL = inputs.TRADE_INPUTS_SQL + """
, prices AS (SELECT trade_type, CAST(price AS DOUBLE) AS x FROM ledger WHERE price IS NOT NULL)
, stats AS (
    SELECT trade_type, count(*) AS n, min(x) AS min, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
    FROM prices GROUP BY trade_type
)
SELECT s.trade_type, s.n, s.min, s.q1, s.median, s.q3, s.max,
       min(p.x) FILTER (WHERE p.x >= s.q1 - 1.5 * (s.q3 - s.q1)) AS lower_whisker,
       max(p.x) FILTER (WHERE p.x <= s.q3 + 1.5 * (s.q3 - s.q1)) AS upper_whisker,
       count(*) FILTER (WHERE p.x < s.q1 - 1.5 * (s.q3 - s.q1) OR p.x > s.q3 + 1.5 * (s.q3 - s.q1))
         AS outliers
FROM stats s JOIN prices p ON s.trade_type IS NOT DISTINCT FROM p.trade_type
GROUP BY ALL
"""

PRICE_DENSITY_SQL = inputs.TRADE_INPUTS_SQL + """
, prices AS (SELECT trade_type, CAST(price AS DOUBLE) AS x FROM ledger WHERE price IS NOT NULL)
, stats AS (
    SELECT trade_type, count(*) AS n, min(x) AS lo, max(x) AS hi,
           0.9 * least(stddev_samp(x), (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / 1.34)
             * pow(count(*), -0.2) AS h
    FROM prices GROUP BY trade_type
), grid AS (
    SELECT s.*, CAST(i AS INTEGER) AS point, s.lo + i * (s.hi - s.lo) / 49 AS price_point
    FROM stats s, range(50) t(i)
)
SELECT g.trade_type, g.point, g.price_point,
       CASE WHEN g.n >= 2 AND g.h > 0
            THEN sum(exp(-0.5 * pow((g.price_point - p.x) / g.h, 2))) / sqrt(2 * pi()) / (g.n * g.h)
       END AS density
FROM grid g JOIN prices p ON g.trade_type IS NOT DISTINCT FROM p.trade_type
GROUP BY g.trade_type, g.point, g.price_point, g.n, g.h
"""

REJECT_SUMMARY_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT broker_date, reject_reason, rejected, total, CAST(rejected AS DOUBLE) / total AS share FROM (
    SELECT CAST(broker_ts AS DATE) AS broker_date, reject_reason, count(*) AS rejected,
           sum(count(*)) OVER (PARTITION BY CAST(broker_ts AS DATE)) AS total
    FROM checked GROUP BY 1, 2)
WHERE reject_reason IS NOT NULL
"""

LATE_TRADES_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT CAST(CAST(broker_ts AS DATE) - trade_date AS INTEGER) AS lag_days, count(*) AS records,
       count(DISTINCT (stock, trade_id)) AS trades
FROM valid GROUP BY 1
"""

SIDE_VWAP_BY_DATE_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT strftime(trade_date, '%Y-%m-%d') AS trade_date, trade_type,
       CAST(sum(price * quantity) AS DOUBLE)
         / nullif(CAST(sum(quantity) FILTER (WHERE price IS NOT NULL) AS DOUBLE), 0) AS vwap,
       CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_price
FROM ledger WHERE trade_date IS NOT NULL GROUP BY 1, 2
"""

NET_ORDER_FLOW_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT *, bought - sold AS net,
       sum(bought - sold) OVER (PARTITION BY stock ORDER BY trade_date) AS running_net
FROM (SELECT stock, trade_date, coalesce(sum(quantity) FILTER (WHERE trade_type = 'buy'), 0) AS bought,
             coalesce(sum(quantity) FILTER (WHERE trade_type = 'sell'), 0) AS sold
      FROM ledger WHERE trade_date IS NOT NULL AND quantity IS NOT NULL AND trade_type IN ('buy', 'sell')
      GROUP BY stock, trade_date)
"""

STOCK_DAILY_RETURNS_SQL = f"""
SELECT stock, trade_date, prev_date, prev_close, close_price, close_price - prev_close AS price_change,
       CAST(close_price - prev_close AS DOUBLE) / nullif(CAST(prev_close AS DOUBLE), 0) AS daily_return
FROM (SELECT stock, trade_date, close_price, lag(trade_date) OVER w AS prev_date, lag(close_price) OVER w AS prev_close
      FROM ({OHLC_SQL}) WINDOW w AS (PARTITION BY stock ORDER BY trade_date))
WHERE prev_date IS NOT NULL
"""
