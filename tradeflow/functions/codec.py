"""Encode trades as JSON payloads in the topic's message format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_trade(stock: str = "stock", trade_id: str = "trade_id", price: str = "price",
                 quantity: str = "quantity", trade_type: str = "trade_type",
                 trade_date: str = "trade_date", trade_time: str = "trade_time") -> Column:
    """One JSON object with the seven trade fields; null fields are left out.

    A date column is written as ``yyyy-MM-dd``; price and quantity are JSON numbers.
    """
    return F.to_json(F.struct(
        F.col(stock).alias("stock"),
        F.col(trade_id).alias("trade_id"),
        F.col(price).alias("price"),
        F.col(quantity).alias("quantity"),
        F.col(trade_type).alias("trade_type"),
        F.date_format(F.col(trade_date), "yyyy-MM-dd").alias("trade_date"),
        F.col(trade_time).alias("trade_time"),
    ))


def encode_trade_bytes(**columns: str) -> Column:
    """``encode_trade`` as UTF-8 bytes, the value of a topic record."""
    return F.encode(encode_trade(**columns), "UTF-8")
