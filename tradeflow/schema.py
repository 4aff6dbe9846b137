"""Column names and types of the trade tables.

``RAW_RECORD`` is a topic record as the broker delivers it; ``TRADE_FIELDS`` is the
fixed seven-field payload; the ledger stores one conformed row per
``(stock, trade_id)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven payload fields, in the order the original producer writes them.
TRADE_FIELDS = ("stock", "trade_id", "price", "quantity", "trade_type", "trade_date", "trade_time")

# Payload fields that must be JSON strings when present.
STRING_FIELDS = ("stock", "trade_id", "trade_type", "trade_date", "trade_time")

# Fields that some stored table uses as a key, hence must be present and non-null.
KEY_FIELDS = ("stock", "trade_id", "trade_type", "trade_date")

# The ledger's key and the order in which competing versions of a trade are resolved.
LEDGER_KEY = ("stock", "trade_id")
ARRIVAL_ORDER = ("broker_ts", "msg_partition", "msg_offset")
RECORD_ID = ("msg_partition", "msg_offset")

# Sides that get a column of their own in pivots.
SIDES = ("buy", "sell")

PRICE_TYPE = T.DecimalType(10, 2)

RAW_RECORD = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("broker_ts", T.TimestampType()),
])

TRADE_PAYLOAD = T.StructType([
    T.StructField("stock", T.StringType()),
    T.StructField("trade_id", T.StringType()),
    T.StructField("price", PRICE_TYPE),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("trade_type", T.StringType()),
    T.StructField("trade_date", T.StringType()),
    T.StructField("trade_time", T.StringType()),
])

LEDGER = T.StructType([
    T.StructField("stock", T.StringType()),
    T.StructField("trade_id", T.StringType()),
    T.StructField("price", PRICE_TYPE),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("trade_type", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("trade_time", T.StringType()),
])

LEDGER_COLUMNS = tuple(f.name for f in LEDGER.fields)

OFFSET_LOG = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("end_offset", T.LongType()),
    T.StructField("trigger_ts", T.TimestampType()),
    T.StructField("committed", T.BooleanType()),
])
