"""Jobs over micro-batches as logged by the stream job's offset log.

The per-batch results of every batch are computed in one job with ``batch_id`` as a
key, then upserted into keyed tables in batch order (newest batch wins per key), which
leaves each table as the stream job's sequential per-batch upserts would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tradeflow.operators import batches, per_batch, records
from tradeflow.plans import inputs
from tradeflow.session import run_folder
from tradeflow.sources import tables
from tradeflow.streaming.tables import BATCH_TABLES, TradeTables, add_side_totals, write_batch_results


def batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch per partition with its offset range, record and valid-record counts."""
    ranges = inputs.ranges(spark, data_dir)
    assigned = batches.assign_batches(inputs.parsed(spark, data_dir), ranges)
    return batches.batch_manifest(ranges, assigned)


def pivot_by_stock_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_batch.pivot_by_stock(inputs.conformed_in_batches(spark, data_dir))


def avg_by_date_side_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_batch.daily_average(inputs.conformed_in_batches(spark, data_dir))


def rank_by_price_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = per_batch.ranked_by_price(inputs.conformed_in_batches(spark, data_dir))
    return ranked.select("msg_partition", "msg_offset", "batch_id", "trade_type", "rank", "stock",
                         "trade_id", "price", "quantity", "trade_date", "trade_time")


def overall_avg_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    out = per_batch.with_batch_average(inputs.conformed_in_batches(spark, data_dir))
    return out.select("msg_partition", "msg_offset", "batch_id", "trade_type", "trade_date",
                      "avg_price_overall")


def running_side_average_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = per_batch.side_totals(inputs.conformed_in_batches(spark, data_dir))
    batch_ids = inputs.ranges(spark, data_dir).select("batch_id").distinct()
    return per_batch.running_side_average(totals, batch_ids)


def replay_batches(spark: SparkSession, data_dir: str, preview: int = 0,
                   outputs: Sequence[str] = BATCH_TABLES) -> TradeTables:
    """Apply every logged batch to a fresh set of stored tables and return them.

    All batches are parsed once (persisted) and each table in ``outputs`` gets one
    write holding every batch's rows; reads resolve the newest batch per key, which is
    the table that applying the batches one after another would leave.  ``outputs`` may also
    name ``side_average``, which counts all of them as its first batch.
    """
    store = TradeTables(run_folder(spark, "batch-tables"))
    if "ledger" in outputs:
        store.load_ledger(tables.stored_trades(spark, data_dir))
    raw = tables.trade_messages(spark, data_dir)
    parsed = batches.assign_batches(
        records.parse_for_tables(raw) if "quarantine" in outputs else records.parse_records(raw),
        inputs.ranges(spark, data_dir)).persist()
    try:
        write_batch_results(store, parsed, preview, outputs)
        if "side_average" in outputs:
            add_side_totals(store, parsed, 0)
    finally:
        parsed.unpersist()
    return store


def batch_pivot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored pivot table after the last batch."""
    store = replay_batches(spark, data_dir, outputs=("pivot",))
    return store.pivot.read(spark, ["stock", "avg_price_buy", "avg_price_sell"])


def batch_daily_average_table(spark: SparkSession, data_dir: str, preview: int = 20) -> DataFrame:
    """The stored daily table after the last batch (each batch's rows previewed first)."""
    store = replay_batches(spark, data_dir, preview, outputs=("daily",))
    return store.daily.read(spark, ["trade_date", "trade_type", "avg_price"])


RANK_TABLE_COLUMNS = ("trade_type", "rank", "stock", "trade_id", "price", "quantity", "trade_date",
                      "trade_time")
PIVOT_TABLE_COLUMNS = ("stock", "avg_price_buy", "avg_price_sell")
OVERALL_TABLE_COLUMNS = ("trade_type", "trade_date", "stock", "trade_id", "price", "quantity",
                         "trade_time", "avg_price_overall")


def batch_rank_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rank table after the last batch."""
    return replay_batches(spark, data_dir, outputs=("ranked",)).ranked.read(spark, RANK_TABLE_COLUMNS)


def batch_overall_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored overall-average table after the last batch."""
    store = replay_batches(spark, data_dir, outputs=("overall",))
    return store.overall.read(spark, OVERALL_TABLE_COLUMNS)


def ranked_in_key_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rank table ordered by side, then rank."""
    return batch_rank_table(spark, data_dir).orderBy("trade_type", "rank")


# Reference SQL (DuckDB) for the jobs above: the shared trade inputs prefix followed by
# each job's own query.  The per-batch results, then the stored tables as the newest
# batch per key leaves them.

PER_BATCH_TABLES_SQL = inputs.TRADE_INPUTS_SQL + """
, pivot_rows AS (
    SELECT batch_id, stock,
           CAST(sum(price) FILTER (WHERE trade_type = 'buy') AS DOUBLE)
             / nullif(count(price) FILTER (WHERE trade_type = 'buy'), 0) AS avg_price_buy,
           CAST(sum(price) FILTER (WHERE trade_type = 'sell') AS DOUBLE)
             / nullif(count(price) FILTER (WHERE trade_type = 'sell'), 0) AS avg_price_sell
    FROM in_batches GROUP BY batch_id, stock
), daily_rows AS (
    SELECT batch_id, strftime(trade_date, '%Y-%m-%d') AS trade_date, trade_type,
           CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_price
    FROM in_batches GROUP BY 1, 2, 3
), ranked_rows AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY batch_id, trade_type
                                      ORDER BY price ASC NULLS FIRST, broker_ts, msg_partition,
                                               msg_offset) AS INTEGER) AS rank
    FROM in_batches
), overall_rows AS (
    SELECT b.*, a.avg_price_overall FROM in_batches b JOIN (
        SELECT batch_id, CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_price_overall
        FROM in_batches GROUP BY batch_id) a USING (batch_id)
), pivot_table AS (
    SELECT stock, avg_price_buy, avg_price_sell FROM (
        SELECT *, row_number() OVER (PARTITION BY stock ORDER BY batch_id DESC) AS rn FROM pivot_rows)
    WHERE rn = 1
), daily_table AS (
    SELECT trade_date, trade_type, avg_price FROM (
        SELECT *, row_number() OVER (PARTITION BY trade_date, trade_type ORDER BY batch_id DESC) AS rn
        FROM daily_rows)
    WHERE rn = 1
), rank_table AS (
    SELECT trade_type, rank, stock, trade_id, CAST(price AS DOUBLE) AS price, quantity, trade_date,
           trade_time FROM (
        SELECT *, row_number() OVER (PARTITION BY trade_type, rank ORDER BY batch_id DESC) AS rn
        FROM ranked_rows)
    WHERE rn = 1
), overall_table AS (
    SELECT trade_type, trade_date, stock, trade_id, CAST(price AS DOUBLE) AS price, quantity, trade_time,
           avg_price_overall FROM (
        SELECT *, row_number() OVER (PARTITION BY trade_type, trade_date
                                     ORDER BY batch_id DESC, broker_ts DESC, msg_partition DESC,
                                              msg_offset DESC) AS rn
        FROM overall_rows)
    WHERE rn = 1
)
"""

BATCH_MANIFEST_SQL = inputs.TRADE_INPUTS_SQL + """
, counted AS (
    SELECT r.batch_id, r.msg_partition, count(*) AS records,
           count(*) FILTER (WHERE c.reject_reason IS NULL) AS valid_records
    FROM checked c JOIN batch_ranges r
      ON c.msg_partition = r.msg_partition AND c.msg_offset >= r.start_offset AND c.msg_offset < r.end_offset
    GROUP BY 1, 2
)
SELECT r.batch_id, r.msg_partition, r.start_offset, r.end_offset, coalesce(c.records, 0) AS records,
       coalesce(c.valid_records, 0) AS valid_records, r.committed
FROM batch_ranges r LEFT JOIN counted c USING (batch_id, msg_partition)
"""

PIVOT_BY_STOCK_PER_BATCH_SQL = PER_BATCH_TABLES_SQL + "SELECT * FROM pivot_rows"

AVG_BY_DATE_SIDE_PER_BATCH_SQL = PER_BATCH_TABLES_SQL + "SELECT * FROM daily_rows"

RANK_BY_PRICE_PER_BATCH_SQL = PER_BATCH_TABLES_SQL + """
SELECT msg_partition, msg_offset, batch_id, trade_type, rank, stock, trade_id, price, quantity,
       trade_date, trade_time
FROM ranked_rows
"""

OVERALL_AVG_PER_BATCH_SQL = PER_BATCH_TABLES_SQL + """
SELECT msg_partition, msg_offset, batch_id, trade_type, trade_date, avg_price_overall FROM overall_rows
"""

RUNNING_SIDE_AVERAGE_BY_BATCH_SQL = PER_BATCH_TABLES_SQL + """
, ids AS (SELECT DISTINCT batch_id FROM batch_ranges)
, totals AS (
    SELECT batch_id, trade_type, sum(price) AS price_sum, count(price) AS priced, count(*) AS trades
    FROM in_batches GROUP BY 1, 2
), firsts AS (SELECT trade_type, min(batch_id) AS first_batch FROM totals GROUP BY 1)
SELECT i.batch_id, f.trade_type,
       CAST((SELECT sum(t.trades) FROM totals t
             WHERE t.trade_type = f.trade_type AND t.batch_id <= i.batch_id) AS BIGINT) AS trades,
       (SELECT CAST(sum(t.price_sum) AS DOUBLE) / nullif(sum(t.priced), 0) FROM totals t
        WHERE t.trade_type = f.trade_type AND t.batch_id <= i.batch_id) AS avg_price
FROM ids i JOIN firsts f ON i.batch_id >= f.first_batch
"""

BATCH_PIVOT_TABLE_SQL = PER_BATCH_TABLES_SQL + "SELECT * FROM pivot_table"

BATCH_DAILY_AVERAGE_TABLE_SQL = PER_BATCH_TABLES_SQL + "SELECT * FROM daily_table"

BATCH_RANK_TABLE_SQL = PER_BATCH_TABLES_SQL + "SELECT * FROM rank_table"

BATCH_OVERALL_TABLE_SQL = PER_BATCH_TABLES_SQL + "SELECT * FROM overall_table"

RANKED_IN_KEY_ORDER_SQL = PER_BATCH_TABLES_SQL + "SELECT * FROM rank_table ORDER BY trade_type, rank"
