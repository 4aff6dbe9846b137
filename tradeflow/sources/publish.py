"""Publish trades as topic records: keyless JSON values, to a folder or a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions.codec import encode_trade_bytes


def trade_records(trades: DataFrame) -> DataFrame:
    """``(stock, trade_id, msg_key, msg_value)``: one keyless record per trade row."""
    return trades.select("stock", "trade_id",
                         F.lit(None).cast(T.BinaryType()).alias("msg_key"),
                         encode_trade_bytes().alias("msg_value"))


def write_records(published: DataFrame, path: str, topic: str = "trades") -> None:
    """Write the records to ``path`` with the columns of a topic export, for a stream to read.

    Each writing task is a topic partition of its own.
    """
    place = F.monotonically_increasing_id()
    (published.select(F.shiftright(place, 33).cast("int").alias("msg_partition"),
                      place.bitwiseAND((1 << 33) - 1).alias("msg_offset"), F.lit(topic).alias("topic"),
                      "msg_key", "msg_value", F.current_timestamp().alias("broker_ts"))
     .write.parquet(path))


def write_json_lines(published: DataFrame, path: str) -> None:
    """Append the record values to ``path`` as a folder of JSON lines."""
    published.select(F.col("msg_value").cast("string").alias("value")).write.mode("append").text(path)


def write_topic(published: DataFrame, topic: str, **kafka_options: str) -> None:
    """Send the records to a Kafka topic (needs the Kafka connector on the classpath)."""
    (published.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
     .write.format("kafka").option("topic", topic).options(**kafka_options).save())


def stream_to_json_lines(published: DataFrame, path: str, checkpoint: str):
    """Start a streaming query that appends published records to a JSON-lines folder."""
    return (published.select(F.col("msg_value").cast("string").alias("value"))
            .writeStream.format("text").option("checkpointLocation", checkpoint).start(path))
