"""Operators over raw topic records: decode, validate, parse and conform.

Input frames carry the raw record columns (``msg_partition``, ``msg_offset``,
``msg_value``, ``broker_ts``; see ``tradeflow.schema.RAW_RECORD``).  Every operator is a
narrow projection or filter, so it runs inside one whole-stage-codegen span right after
the scan, works on a micro-batch or a stream, and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.dates import normalize_date
from tradeflow.functions.validation import parse_payload, sent_trade_date, strict_date
from tradeflow.schema import TRADE_FIELDS

PARSED_COLUMNS = ("msg_partition", "msg_offset", "broker_ts", "stock", "trade_id", "price",
                  "quantity", "trade_type", "trade_date", "trade_time", "reject_reason")


def decode_payload(records: DataFrame) -> DataFrame:
    """Each record's value as text, whole and untouched: ``(msg_partition, msg_offset, payload)``."""
    return records.select("msg_partition", "msg_offset",
                          F.col("msg_value").cast("string").alias("payload"))


def parse_records(records: DataFrame, keep: tuple[str, ...] = (), numbers_in_text: bool = False) -> DataFrame:
    """Parse every record into the seven trade fields plus ``reject_reason``.

    One row per record, rejected ones included.  Valid records keep their text fields
    exactly as sent, ``price`` rounded half up to ``decimal(10,2)`` and ``quantity`` as
    an int; rejected records have null trade fields.  Columns named in ``keep`` (such
    as ``msg_value`` or ``batch_id``) are carried along.  ``numbers_in_text`` also accepts
    prices and quantities sent as strings.
    """
    base = records.select("msg_partition", "msg_offset", "broker_ts", *keep,
                          *([] if "msg_value" in keep else ["msg_value"]))
    parsed = parse_payload(base, numbers_in_text=numbers_in_text)
    return parsed.select("msg_partition", "msg_offset", "broker_ts", *keep, *TRADE_FIELDS,
                         "reject_reason")


def parse_for_tables(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``parse_records`` with the payloads of rejected records, which the quarantine stores.

    Valid records are stored by their fields, so their ``msg_value`` is null: persisted, the
    frame takes less than half the space.
    """
    parsed = parse_records(records, keep=("msg_value", *keep))
    return parsed.withColumn("msg_value", F.when(F.col("reject_reason").isNotNull(), F.col("msg_value")))


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_records`` output that a trade table cannot hold."""
    return parsed.where(F.col("reject_reason").isNotNull())


def valid_records(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_records`` output that are valid trades."""
    return parsed.where(F.col("reject_reason").isNull())


def conform(valid: DataFrame, keep: tuple[str, ...] = ("msg_partition", "msg_offset", "broker_ts")) -> DataFrame:
    """Coerce valid parsed trades to the ledger's types.

    ``trade_id`` becomes lower case, ``trade_date`` a date; the other fields keep their
    parsed value.  The columns named in ``keep`` (record identity and arrival time by
    default) are carried along.
    """
    extra = [c for c in keep if c in valid.columns and c not in ("stock", "trade_id")]
    return valid.select(
        *extra,
        "stock",
        F.lower("trade_id").alias("trade_id"),
        "price", "quantity", "trade_type",
        strict_date(F.col("trade_date")).alias("trade_date"),
        "trade_time",
    )


def stringify(valid: DataFrame) -> DataFrame:
    """Every trade field as text: prices with exactly two decimals, quantities in digits."""
    return valid.select(
        "msg_partition", "msg_offset",
        *[F.col(c).cast("string").alias(c) for c in
          ("stock", "trade_id", "price", "quantity", "trade_type", "trade_date", "trade_time")],
    )


def dated_records(records: DataFrame) -> DataFrame:
    """Records whose payload holds a string ``trade_date``, taken before any date parsing."""
    dated = sent_trade_date(records.select("msg_partition", "msg_offset", "msg_value"))
    return dated.select("msg_partition", "msg_offset", "trade_date").where(
        F.col("trade_date").isNotNull())


def normalize_dates(dated: DataFrame) -> DataFrame:
    """Parse ``trade_date`` strictly and format it back; null where it is not a date."""
    return dated.select("msg_partition", "msg_offset",
                        strict_date(F.col("trade_date")).alias("trade_day"),
                        normalize_date(F.col("trade_date")).alias("trade_date_text"))


def conformed_trades(records: DataFrame) -> DataFrame:
    """Valid records of a raw record frame, conformed, with identity and arrival time."""
    return conform(valid_records(parse_records(records)))
