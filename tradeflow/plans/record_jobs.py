"""Jobs over the raw topic records: decode, validate, parse, conform, encode, publish."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions import codec
from tradeflow.operators import ledger, records
from tradeflow.plans import inputs
from tradeflow.session import run_folder
from tradeflow.sources import publish, tables
from tradeflow.sources.store import KeyedTable


def raw_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's value decoded as text, before any parsing."""
    return records.decode_payload(tables.trade_messages(spark, data_dir))


def parse_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record parsed into the seven trade fields, with its reject reason."""
    return inputs.parsed(spark, data_dir)


def rejected_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records with their reason, also written to a quarantine table."""
    rejects = records.rejected_records(
        records.parse_records(tables.trade_messages(spark, data_dir), keep=("msg_value",)))
    quarantine = KeyedTable(os.path.join(run_folder(spark, "quarantine"), "quarantine"),
                            key=("msg_partition", "msg_offset"))
    quarantine.write_base(rejects.select("msg_partition", "msg_offset", "broker_ts",
                                         "msg_value", "reject_reason"))
    return quarantine.read(spark).select("msg_partition", "msg_offset", "reject_reason")


def conform_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records coerced to the ledger's column types."""
    return inputs.conformed(spark, data_dir).drop("broker_ts")


def stringify_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of every valid record as text."""
    return records.stringify(records.valid_records(inputs.parsed(spark, data_dir)))


def dated_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records carrying a string trade date, before any date parsing."""
    return records.dated_records(tables.trade_messages(spark, data_dir))


def normalize_trade_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade dates read strictly as yyyy-MM-dd and written back."""
    return records.normalize_dates(records.dated_records(tables.trade_messages(spark, data_dir)))


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of each trade among the topic's valid records."""
    return ledger.latest_records(inputs.conformed(spark, data_dir))


def encode_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trades encoded as JSON objects in the topic's message format."""
    stored = tables.stored_trades(spark, data_dir)
    return stored.select("stock", "trade_id", codec.encode_trade().alias("value"))


def publish_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trades published as keyless JSON records to a folder of JSON lines."""
    out = os.path.join(run_folder(spark, "publish"), "topic")
    published = publish.trade_records(tables.stored_trades(spark, data_dir))
    publish.write_json_lines(published, out)
    return published


def generate_trades(spark: SparkSession, data_dir: str, n: int | None = None,
                    seed: int = 42) -> DataFrame:
    """Seeded synthetic trades over the traded symbols.

    By default one trade per topic record, so the volume follows the data.
    """
    from tradeflow.functions import synthetic
    if n is None:
        n = tables.trade_messages(spark, data_dir).count()
    ids = spark.range(n).select(F.col("id").alias("seq"))
    return synthetic.generate_trades(ids, tables.symbols(spark, data_dir), seed)


# Reference SQL (DuckDB) for the jobs above; each is the shared trade inputs prefix
# followed by the job's own query.

PARSE_TRADES_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT msg_partition, msg_offset, broker_ts,
       CASE WHEN reject_reason IS NULL THEN s_stock END AS stock,
       CASE WHEN reject_reason IS NULL THEN s_trade_id END AS trade_id,
       CASE WHEN reject_reason IS NULL THEN CAST(n_price AS DECIMAL(10, 2)) END AS price,
       CASE WHEN reject_reason IS NULL THEN CAST(n_quantity AS INTEGER) END AS quantity,
       CASE WHEN reject_reason IS NULL THEN s_trade_type END AS trade_type,
       CASE WHEN reject_reason IS NULL THEN s_trade_date END AS trade_date,
       CASE WHEN reject_reason IS NULL THEN s_trade_time END AS trade_time,
       reject_reason
FROM checked
"""

REJECTED_TRADES_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT msg_partition, msg_offset, reject_reason FROM checked WHERE reject_reason IS NOT NULL
"""

CONFORM_TRADES_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT msg_partition, msg_offset, stock, trade_id, price, quantity, trade_type, trade_date, trade_time
FROM valid
"""

LATEST_BY_KEY_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT stock, trade_id, price, quantity, trade_type, trade_date, trade_time, msg_partition, msg_offset
FROM (SELECT *, row_number() OVER (PARTITION BY stock, trade_id
                                   ORDER BY broker_ts DESC, msg_partition DESC, msg_offset DESC) AS rn
      FROM valid)
WHERE rn = 1
"""

STRINGIFY_TRADES_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT msg_partition, msg_offset, stock, sent_id AS trade_id, CAST(price AS VARCHAR) AS price,
       CAST(quantity AS VARCHAR) AS quantity, trade_type, sent_date AS trade_date, trade_time
FROM valid
"""

DATED_TRADES_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT msg_partition, msg_offset, s_trade_date AS trade_date FROM kinds WHERE k_trade_date = 'VARCHAR'
"""

NORMALIZE_TRADE_DATES_SQL = inputs.TRADE_INPUTS_SQL + """
SELECT msg_partition, msg_offset, trade_day, strftime(trade_day, '%Y-%m-%d') AS trade_date_text
FROM (SELECT msg_partition, msg_offset,
             CASE WHEN regexp_full_match(s_trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(s_trade_date, '%Y-%m-%d') AS DATE) END AS trade_day
      FROM kinds WHERE k_trade_date = 'VARCHAR')
"""
