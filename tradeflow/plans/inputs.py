"""Shared inputs of the jobs: parsed records, conformed trades, the ledger, batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.operators import batches, ledger, records
from tradeflow.sources import tables


def parsed(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every topic record parsed, with its reject reason (and the raw columns in ``keep``)."""
    return records.parse_records(tables.trade_messages(spark, data_dir), keep=keep)


def conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid topic records in ledger types, with identity and arrival time."""
    return records.conform(records.valid_records(parsed(spark, data_dir)))


def the_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ledger after every valid topic record is upserted."""
    return ledger.apply_records(tables.stored_trades(spark, data_dir), conformed(spark, data_dir))


def ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range of every micro-batch per partition."""
    return batches.batch_ranges(tables.offset_log(spark, data_dir),
                                tables.trade_messages(spark, data_dir).select("msg_partition", "msg_offset"))


def parsed_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records with the micro-batch each belongs to."""
    return batches.assign_batches(parsed(spark, data_dir), ranges(spark, data_dir))


def conformed_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records conformed, with ``batch_id`` and arrival order."""
    return records.conform(records.valid_records(parsed_in_batches(spark, data_dir)),
                           keep=("batch_id", "msg_partition", "msg_offset", "broker_ts"))


# Reference SQL (DuckDB) for the shared inputs above, written independently of the
# Spark code so that tests can check each job against it.  It is the common WITH
# prefix of every job's reference SQL and defines:
#   checked      every record with its parsed fields and reject reason (null if valid)
#   valid        valid records conformed to ledger types, with arrival order
#   ledger       stored trades with every valid record upserted, newest version whole
#   batch_ranges offset range of every micro-batch per partition, plus the final batch
#   in_batches   valid records with the batch holding them
TRADE_INPUTS_SQL = r"""
WITH decoded AS (
    SELECT msg_partition, msg_offset, broker_ts, try(decode(msg_value)) AS txt
    FROM trade_messages
), docs AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                   THEN txt::JSON END AS j
    FROM decoded
), kinds AS (
    SELECT msg_partition, msg_offset, broker_ts, j,
           json_type(j, '$.stock') AS k_stock, json_type(j, '$.trade_id') AS k_trade_id,
           json_type(j, '$.trade_type') AS k_trade_type, json_type(j, '$.trade_date') AS k_trade_date,
           json_type(j, '$.trade_time') AS k_trade_time, json_type(j, '$.price') AS k_price,
           json_type(j, '$.quantity') AS k_quantity,
           json_extract_string(j, '$.stock') AS s_stock, json_extract_string(j, '$.trade_id') AS s_trade_id,
           json_extract_string(j, '$.trade_type') AS s_trade_type,
           json_extract_string(j, '$.trade_date') AS s_trade_date,
           json_extract_string(j, '$.trade_time') AS s_trade_time,
           round(TRY_CAST(json_extract(j, '$.price')::VARCHAR AS DECIMAL(38, 10)), 2) AS n_price,
           TRY_CAST(json_extract(j, '$.quantity')::VARCHAR AS HUGEINT) AS n_quantity
    FROM docs
), checked AS (
    SELECT msg_partition, msg_offset, broker_ts,
           CASE
             WHEN j IS NULL THEN 'not_json'
             WHEN (k_stock NOT IN ('VARCHAR', 'NULL')) OR (k_trade_id NOT IN ('VARCHAR', 'NULL'))
               OR (k_trade_type NOT IN ('VARCHAR', 'NULL')) OR (k_trade_date NOT IN ('VARCHAR', 'NULL'))
               OR (k_trade_time NOT IN ('VARCHAR', 'NULL'))
               OR (k_price NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))
               OR (k_price IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND (n_price IS NULL OR abs(n_price) >= 100000000))
               OR (k_quantity NOT IN ('NULL', 'BIGINT', 'UBIGINT'))
               OR (k_quantity IN ('BIGINT', 'UBIGINT')
                   AND (n_quantity IS NULL OR n_quantity < -2147483648 OR n_quantity > 2147483647))
               THEN 'bad_type'
             WHEN s_stock IS NULL OR s_trade_id IS NULL OR s_trade_type IS NULL OR s_trade_date IS NULL
               THEN 'missing_key'
             WHEN NOT regexp_full_match(s_trade_id,
                  '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
               THEN 'bad_id'
             WHEN NOT regexp_full_match(s_trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               OR try_strptime(s_trade_date, '%Y-%m-%d') IS NULL THEN 'bad_date'
             WHEN s_trade_time IS NOT NULL
               AND NOT regexp_full_match(s_trade_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
               THEN 'bad_time'
           END AS reject_reason,
           s_stock, s_trade_id, n_price, n_quantity, s_trade_type, s_trade_date, s_trade_time
    FROM kinds
), valid AS (
    SELECT msg_partition, msg_offset, broker_ts, s_stock AS stock, lower(s_trade_id) AS trade_id,
           CAST(n_price AS DECIMAL(10, 2)) AS price, CAST(n_quantity AS INTEGER) AS quantity,
           s_trade_type AS trade_type, CAST(s_trade_date AS DATE) AS trade_date,
           s_trade_time AS trade_time, s_trade_date AS sent_date, s_trade_id AS sent_id
    FROM checked WHERE reject_reason IS NULL
), versions AS (
    SELECT stock, lower(trade_id) AS trade_id, price, quantity, trade_type, trade_date, trade_time,
           0 AS src, NULL::TIMESTAMP AS broker_ts, NULL::INTEGER AS msg_partition, NULL::BIGINT AS msg_offset
    FROM stored_trades
    UNION ALL
    SELECT stock, trade_id, price, quantity, trade_type, trade_date, trade_time,
           1, broker_ts, msg_partition, msg_offset
    FROM valid
), ledger AS (
    SELECT stock, trade_id, price, quantity, trade_type, trade_date, trade_time FROM (
        SELECT *, row_number() OVER (PARTITION BY stock, trade_id
                                     ORDER BY src DESC, broker_ts DESC, msg_partition DESC,
                                              msg_offset DESC) AS rn
        FROM versions) WHERE rn = 1
), logged AS (
    SELECT batch_id, msg_partition,
           coalesce(lag(end_offset) OVER (PARTITION BY msg_partition ORDER BY batch_id), 0) AS start_offset,
           end_offset, committed
    FROM offset_log
), last_logged AS (
    SELECT msg_partition, arg_max(end_offset, batch_id) AS last_end FROM offset_log GROUP BY msg_partition
), tops AS (
    SELECT msg_partition, max(msg_offset) + 1 AS top FROM trade_messages GROUP BY msg_partition
), batch_ranges AS (
    SELECT * FROM logged
    UNION ALL
    SELECT coalesce((SELECT max(batch_id) + 1 FROM offset_log), 0) AS batch_id,
           coalesce(l.msg_partition, t.msg_partition) AS msg_partition,
           coalesce(l.last_end, 0) AS start_offset,
           greatest(coalesce(l.last_end, 0), coalesce(t.top, 0)) AS end_offset,
           false AS committed
    FROM last_logged l FULL OUTER JOIN tops t ON l.msg_partition = t.msg_partition
), in_batches AS (
    SELECT r.batch_id, v.*
    FROM valid v JOIN batch_ranges r
      ON v.msg_partition = r.msg_partition AND v.msg_offset >= r.start_offset AND v.msg_offset < r.end_offset
)
"""
