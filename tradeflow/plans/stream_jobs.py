"""Streaming jobs run to the end of the topic, returning the tables they keep.

The topic is streamed from the ``trade_messages`` table (a topic export); each job
gets a fresh run folder under the checkpoint root for its tables and checkpoint, and
runs with an available-now trigger so it stops once every record is processed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.means import mean_of
from tradeflow.operators import batches, records
from tradeflow.plans import inputs
from tradeflow.session import run_folder
from tradeflow.schema import SIDES
from tradeflow.sources import publish, tables, topic
from tradeflow.sources.store import KeyedTable
from tradeflow.streaming import bars, bursts, deliveries, jobs, resume, silence
from tradeflow.streaming.tables import TradeTables, add_side_totals, write_batch_results


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.export_stream(spark, tables.table_path(data_dir, "trade_messages"))


def ingest_trade_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the stored ledger (rejects quarantined) and read the ledger."""
    root = run_folder(spark, "ingest")
    store = TradeTables(root)
    store.load_ledger(tables.stored_trades(spark, data_dir))
    q = jobs.start_pipeline(_topic(spark, data_dir), store, os.path.join(root, "_checkpoint"),
                            outputs="ledger", available_now=True)
    q.awaitTermination()
    return store.read_ledger(spark)


def _running(spark: SparkSession, data_dir: str, job: str, keys: list[str], pivot: bool = False,
             complete: bool = False) -> DataFrame:
    root = run_folder(spark, job)
    measures = [f"{m}_{s} {t}" for s in SIDES for m, t in (("sum", "decimal(20,2)"), ("n", "long"))] if pivot \
        else ["price_sum decimal(20,2)", "priced long"]
    table = KeyedTable(os.path.join(root, "totals"), keys,
                       schema=", ".join([*(f"{k} string" for k in keys), *measures, "trades long"]))
    q = jobs.start_running_totals(_topic(spark, data_dir), keys, table, os.path.join(root, "_checkpoint"),
                                  pivot=pivot, complete=complete, available_now=True)
    q.awaitTermination()
    return jobs.running_means(table, spark, keys, pivot)


def running_side_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running side-average table after the whole topic is streamed."""
    return _running(spark, data_dir, "side-average", ["trade_type"], complete=True).select(
        "trade_type", "avg_price")


def running_pivot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative buy and sell means per stock after the whole topic is streamed."""
    return _running(spark, data_dir, "running-pivot", ["stock"], pivot=True)


def running_daily_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative mean per trade date and side after the whole topic is streamed."""
    return _running(spark, data_dir, "running-daily", ["trade_date", "trade_type"]).select(
        "trade_date", "trade_type", "trades", "avg_price")


def side_avg_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored running side averages as a series ordered by side."""
    return running_side_average_stream(spark, data_dir).orderBy("trade_type")


def raw_message_tap(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Print the topic's decoded records per micro-batch; return them all, as the stream stored them."""
    root = run_folder(spark, "tap")
    tapped = KeyedTable(os.path.join(root, "records"), ("msg_partition", "msg_offset"),
                        schema="msg_partition int, msg_offset long, payload string")
    q = jobs.start_tap(_topic(spark, data_dir), rows, os.path.join(root, "_checkpoint"), available_now=True,
                       table=tapped)
    q.awaitTermination()
    # The folder is new and the run unbroken, so every batch was stored once.
    return tapped.versions(spark).select("msg_partition", "msg_offset", "payload")


def trade_stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """One streaming query, reading the topic once, feeding every stored table and the tap.

    Each micro-batch is printed (the raw tap), parsed once, and applied to the ledger,
    the quarantine, the four per-batch tables and the running side average.  Returns
    ``(table, rows)`` for every stored table it kept.
    """
    root = run_folder(spark, "fan-out")
    store = TradeTables(root)
    store.load_ledger(tables.stored_trades(spark, data_dir))
    q = jobs.start_pipeline(_topic(spark, data_dir), store, os.path.join(root, "_checkpoint"),
                            available_now=True, side_average=True, tap_rows=20)
    q.awaitTermination()
    side = store.side_average.read(spark)
    kept = {"ledger": store.read_ledger(spark), "quarantine": store.quarantine.read(spark),
            "side_average": side.select("trade_type", mean_of(F.col("price_sum"), F.col("priced"))
                                        .alias("avg_price")),
            "pivot": store.pivot.read(spark), "daily": store.daily.read(spark),
            "ranked": store.ranked.read(spark), "overall": store.overall.read(spark)}
    out = None
    for name, df in kept.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def _committed(spark: SparkSession, data_dir: str, parsed: DataFrame) -> DataFrame:
    """The records of ``parsed`` that lie in committed batches, with ``batch_id``."""
    done = tables.offset_log(spark, data_dir).where("committed").select("batch_id").distinct()
    return batches.assign_batches(parsed, inputs.ranges(spark, data_dir).join(done, "batch_id", "left_semi"))


def resume_tables(spark: SparkSession, data_dir: str) -> TradeTables:
    """The stored tables after the stopped job is restarted from its offset log.

    The tables first receive the committed batches (the stopped run); the restart then
    re-runs the uncommitted batch with its logged offsets and reads the remaining
    records as the next batch, both applied in one write per table.  The running side
    averages count the stopped run as their first batch and the restart as their second.
    """
    log = tables.offset_log(spark, data_dir)
    raw = tables.trade_messages(spark, data_dir)
    store = TradeTables(run_folder(spark, "resume"))
    store.load_ledger(tables.stored_trades(spark, data_dir))
    stopped_run = _committed(spark, data_dir, records.parse_for_tables(raw)).persist()
    try:
        write_batch_results(store, stopped_run)
        add_side_totals(store, stopped_run, 0)
    finally:
        stopped_run.unpersist()
    ranges = inputs.ranges(spark, data_dir)
    unread = resume.redo_batch(ranges, log).unionByName(resume.pending_after(ranges, log))
    restart = records.parse_for_tables(resume.read_ranges(raw, unread), keep=("batch_id",)).persist()
    try:
        write_batch_results(store, restart)
        add_side_totals(store, restart, 1)
    finally:
        restart.unpersist()
    return store


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart a stopped job from its offset log; return the per-partition resume plan.

    The restart itself is ``resume_tables``: committed batches are never applied
    again, and the uncommitted one is redone with exactly its logged offsets.
    """
    resume_tables(spark, data_dir)
    log = tables.offset_log(spark, data_dir)
    raw = tables.trade_messages(spark, data_dir)
    return resume.resume_plan(log, raw)


def replay_from_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole topic from offset 0 into a ledger already holding a partial run."""
    root = run_folder(spark, "replay")
    store = TradeTables(root)
    store.load_ledger(tables.stored_trades(spark, data_dir))
    earlier = _committed(spark, data_dir, records.parse_for_tables(tables.trade_messages(spark, data_dir))).persist()
    try:
        write_batch_results(store, earlier, outputs=("quarantine", "ledger"))
    finally:
        earlier.unpersist()
    q = jobs.start_pipeline(_topic(spark, data_dir), store, os.path.join(root, "_checkpoint-replay"),
                            outputs="ledger", available_now=True)
    q.awaitTermination()
    return store.read_ledger(spark)


def publish_and_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored ledger as topic records and stream them into a new, empty ledger."""
    root = run_folder(spark, "publish")
    published = os.path.join(root, "topic")
    publish.write_records(publish.trade_records(tables.stored_trades(spark, data_dir)), published)
    store = TradeTables(os.path.join(root, "tables"))
    store.load_ledger(tables.stored_trades(spark, data_dir).limit(0))
    q = jobs.start_pipeline(topic.export_stream(spark, published), store, os.path.join(root, "_checkpoint"),
                            outputs="ledger", available_now=True)
    q.awaitTermination()
    return store.read_ledger(spark)


def first_deliveries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trades of the topic, each once: copies within three days of a delivery are dropped."""
    root = run_folder(spark, "deliveries")
    folder = os.path.join(root, "trades")
    deliveries.start_first_deliveries(_topic(spark, data_dir), folder, os.path.join(root, "_checkpoint"),
                                      available_now=True).awaitTermination()
    return spark.read.schema(deliveries.DELIVERY).parquet(folder)


def _delivered(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """A stream of the topic's first deliveries, which are stored under ``root``."""
    trades = os.path.join(root, "trades")
    deliveries.start_first_deliveries(_topic(spark, data_dir), trades, os.path.join(root, "_checkpoint-trades"),
                                      available_now=True).awaitTermination()
    return spark.readStream.schema(deliveries.DELIVERY).parquet(trades)


def intraday_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price bars of 15 minutes per stock, from a stream of first deliveries."""
    root = run_folder(spark, "bars")
    stored = os.path.join(root, "bars")
    bars.start_price_bars(_delivered(spark, data_dir, root), stored, os.path.join(root, "_checkpoint-bars"),
                          available_now=True).awaitTermination()
    return bars.read_bars(spark.read.schema(bars.STORED).parquet(stored))


def trading_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of trading in a stock without a pause of 10 minutes, from a stream of first deliveries."""
    root = run_folder(spark, "bursts")
    stored, checkpoint = os.path.join(root, "bursts"), os.path.join(root, "_checkpoint-bursts")
    bursts.start_trading_bursts(_delivered(spark, data_dir, root), stored, checkpoint, available_now=True).awaitTermination()
    return bursts.read_bursts(spark, stored, checkpoint)


def wash_trades_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buys and sells that may cancel each other out: one stock and quantity, nearly one price, within 5 minutes."""
    root = run_folder(spark, "wash-trades")
    stored = os.path.join(root, "pairs")
    trades = _delivered(spark, data_dir, root)
    bursts.start_wash_trades(trades, trades, stored, os.path.join(root, "_checkpoint-pairs"), available_now=True).awaitTermination()
    return spark.read.schema(bursts.WASH_TRADE).parquet(stored)


def silent_stocks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences of over 4 hours per stock, each reported once it has lasted that long."""
    root = run_folder(spark, "silences")
    stored = os.path.join(root, "reports")
    silence.start_silences(_topic(spark, data_dir), stored, os.path.join(root, "_checkpoint"), available_now=True).awaitTermination()
    return silence.read_silences(spark.read.schema(silence.REPORT).parquet(stored))


def restart_without_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the job anew on the tables of an earlier run; return the overall-average table.

    The earlier run leaves the per-batch tables after its last committed batch.  The new run
    reads every partition from its first offset, as one batch, and reports a table's failed
    write without giving up the others.
    """
    root = run_folder(spark, "anew")
    kept = ("pivot", "daily", "ranked", "overall")
    # The new run's batch is the whole topic, so the earlier run's records are among it.
    whole = inputs.parsed(spark, data_dir).withColumn("batch_id", F.lit(0).cast("long")).persist()
    try:
        earlier = _committed(spark, data_dir, whole.drop("batch_id")).persist()
        try:
            write_batch_results(TradeTables(root), earlier, outputs=kept)
        finally:
            earlier.unpersist()
        anew = TradeTables(root, run=1)
        write_batch_results(anew, whole, outputs=kept, on_error="continue")
    finally:
        whole.unpersist()
    return anew.overall.read(spark, ["trade_type", "trade_date", "stock", "trade_id", "price", "quantity",
                                     "trade_time", "avg_price_overall"])


# Reference SQL (DuckDB) for the results of the streaming jobs above once the whole
# topic is read: the shared trade inputs prefix followed by each job's own query.

RUNNING_SIDE_AVERAGE_STREAM_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT trade_type, CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_price
FROM valid GROUP BY trade_type
"""

SIDE_AVG_SERIES_SQL = RUNNING_SIDE_AVERAGE_STREAM_SQL + "ORDER BY trade_type"

RUNNING_PIVOT_STREAM_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT stock,
       CAST(sum(price) FILTER (WHERE trade_type = 'buy') AS DOUBLE)
         / nullif(count(price) FILTER (WHERE trade_type = 'buy'), 0) AS avg_price_buy,
       CAST(sum(price) FILTER (WHERE trade_type = 'sell') AS DOUBLE)
         / nullif(count(price) FILTER (WHERE trade_type = 'sell'), 0) AS avg_price_sell
FROM valid GROUP BY stock
"""

RUNNING_DAILY_AVERAGE_STREAM_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT strftime(trade_date, '%Y-%m-%d') AS trade_date, trade_type, count(*) AS trades,
       CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_price
FROM valid GROUP BY 1, 2
"""

INGEST_TRADE_STREAM_SQL = inputs.TRADE_INPUTS_SQL + "SELECT * FROM ledger"

FIRST_DELIVERIES_STREAM_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT msg_partition, msg_offset, broker_ts, stock, trade_id, price, quantity, trade_type, trade_date, trade_time
FROM valid
QUALIFY coalesce(broker_ts - lag(broker_ts) OVER (
    PARTITION BY stock, trade_id, price, quantity, trade_type, trade_date, trade_time
    ORDER BY broker_ts, msg_partition, msg_offset) > INTERVAL 72 HOURS, true)
"""

INTRADAY_BARS_STREAM_SQL = f"""
SELECT stock, bar_start, count(*) FILTER (NOT is_late) AS trades, coalesce(sum(quantity) FILTER (NOT is_late), 0) AS volume,
       arg_min(price, o) FILTER (NOT is_late) AS open_price, max(price) FILTER (NOT is_late) AS high_price,
       min(price) FILTER (NOT is_late) AS low_price, arg_max(price, o) FILTER (NOT is_late) AS close_price,
       count(*) FILTER (is_late) AS late
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, traded) AS bar_start, {{'a': traded, 'b': broker_ts, 'p': msg_partition, 'm': msg_offset}} AS o,
           broker_ts > time_bucket(INTERVAL 15 MINUTES, traded) + INTERVAL 75 MINUTES AS is_late
    FROM (SELECT *, trade_date + CAST(trade_time AS TIME) AS traded FROM ({FIRST_DELIVERIES_STREAM_SQL})
          WHERE price IS NOT NULL AND trade_time IS NOT NULL))
GROUP BY stock, bar_start
"""

_REPORTED_IN_TIME_SQL = f"""
SELECT * FROM (SELECT *, trade_date + CAST(trade_time AS TIME) AS traded FROM ({FIRST_DELIVERIES_STREAM_SQL}) WHERE trade_time IS NOT NULL)
WHERE broker_ts BETWEEN traded AND traded + INTERVAL 1 DAY
"""

TRADING_BURSTS_STREAM_SQL = f"""
SELECT stock, min(traded) AS burst_start, max(traded) AS burst_end, count(*) AS trades, coalesce(sum(quantity), 0) AS volume
FROM (SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY stock ORDER BY traded, msg_partition, msg_offset) AS burst
      FROM (SELECT *, coalesce(traded - lag(traded) OVER (PARTITION BY stock ORDER BY traded, msg_partition, msg_offset)
                               >= INTERVAL 10 MINUTES, true) AS fresh
            FROM ({_REPORTED_IN_TIME_SQL})))
GROUP BY stock, burst
"""

WASH_TRADES_STREAM_SQL = f"""
WITH t AS MATERIALIZED (SELECT * FROM ({_REPORTED_IN_TIME_SQL}) WHERE price IS NOT NULL AND quantity > 0)
SELECT b.msg_partition AS buy_partition, b.msg_offset AS buy_offset, s.msg_partition AS sell_partition, s.msg_offset AS sell_offset,
       b.stock, b.quantity, b.trade_id AS buy_id, s.trade_id AS sell_id, b.price AS buy_price, s.price AS sell_price,
       b.traded AS buy_time, s.traded AS sell_time
FROM t b JOIN t s ON b.stock = s.stock AND b.quantity = s.quantity AND b.trade_id <> s.trade_id
WHERE b.trade_type = 'buy' AND s.trade_type = 'sell' AND abs(epoch(b.traded) - epoch(s.traded)) <= 300
  AND abs(b.price - s.price) * 20 <= abs(b.price)
"""

SILENT_STOCKS_STREAM_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT stock, broker_ts AS last_ts, next_ts AS resumed_ts
FROM (SELECT stock, broker_ts, lead(broker_ts) OVER (PARTITION BY stock ORDER BY broker_ts) AS next_ts FROM valid)
WHERE coalesce(next_ts, (SELECT max(broker_ts) FROM trade_messages)) - broker_ts > INTERVAL 4 HOURS
"""

REPLAY_FROM_EARLIEST_SQL = INGEST_TRADE_STREAM_SQL

RESUME_AFTER_STOP_SQL = inputs.TRADE_INPUTS_SQL + """
, plan AS (
    SELECT msg_partition,
           coalesce(arg_max(end_offset, batch_id) FILTER (WHERE committed), 0) AS resume_offset,
           min(batch_id) FILTER (WHERE NOT committed) AS redo_batch_id,
           coalesce(arg_min(end_offset, batch_id) FILTER (WHERE NOT committed),
                    arg_max(end_offset, batch_id) FILTER (WHERE committed), 0) AS redo_end
    FROM offset_log GROUP BY msg_partition
)
SELECT p.msg_partition, p.resume_offset, p.redo_batch_id, p.redo_end - p.resume_offset AS redo_records,
       (SELECT count(*) FROM trade_messages m
        WHERE m.msg_partition = p.msg_partition AND m.msg_offset >= p.redo_end) AS pending_records
FROM plan p
"""

RESTART_WITHOUT_CHECKPOINT_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT trade_type, trade_date, r.stock, r.trade_id, CAST(r.price AS DOUBLE) AS price, r.quantity, r.trade_time,
       (SELECT CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) FROM valid) AS avg_price_overall
FROM (SELECT trade_type, trade_date, arg_max(
          {'stock': stock, 'trade_id': trade_id, 'price': price, 'quantity': quantity, 'trade_time': trade_time},
          {'t': broker_ts, 'p': msg_partition, 'o': msg_offset}) AS r
      FROM valid GROUP BY trade_type, trade_date)
"""
