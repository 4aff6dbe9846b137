"""Seeded synthetic trades over the producer's domains.

Every value is a hash of ``(seed, field, seq)``, so the same ``seq`` gets the same
trade whatever the partitioning, on a static id range or a streaming ``rate`` source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# First day of generated trades, and the number of days they span.
START_DATE = "2026-03-02"
SPAN_DAYS = 30


def _hash(seed: int, field: str, seq: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(field), seq)


def _pick(seed: int, field: str, seq: Column, n: Column | int) -> Column:
    return F.pmod(_hash(seed, field, seq), F.lit(n) if isinstance(n, int) else n)


def uuid4(seed: int, seq: Column) -> Column:
    """A lower-case version-4 UUID drawn from ``md5(seed, seq)``."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("trade_id"), seq.cast("string")))
    variant = F.substring(F.lit("89ab"), (F.pmod(F.conv(F.substring(h, 17, 1), 16, 10).cast("int"), F.lit(4)) + 1), 1)
    return F.concat(F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-4"),
                    F.substring(h, 14, 3), F.lit("-"), variant, F.substring(h, 18, 3), F.lit("-"),
                    F.substring(h, 21, 12))


def generate_trades(ids: DataFrame, symbols: DataFrame, seed: int = 42) -> DataFrame:
    """One trade per ``seq`` of ``ids`` over the traded ``symbols``.

    ``stock`` is a traded symbol, ``price`` 100.00 to 200.00, ``quantity`` 1 to 100,
    ``trade_type`` buy or sell, and date and time come from one instant in the
    ``SPAN_DAYS`` days from ``START_DATE``.
    """
    traded = symbols.where(F.col("traded")).select(F.col("symbol").alias("stock"))
    numbered = traded.withColumn("_i", F.row_number().over(Window.orderBy("stock")) - 1)
    size = traded.agg(F.count(F.lit(1)).alias("_n"))
    seq = F.col("seq")
    second = _pick(seed, "instant", seq, SPAN_DAYS * 86400)
    day_second = F.pmod(second, F.lit(86400))
    trades = (ids.crossJoin(F.broadcast(size))
              .withColumn("_i", _pick(seed, "stock", seq, F.col("_n")))
              .join(numbered, "_i")
              .select(
                  seq.cast("long").alias("seq"),
                  "stock",
                  uuid4(seed, seq).alias("trade_id"),
                  ((_pick(seed, "price", seq, 10001) + 10000).cast("decimal(12,0)") / 100)
                  .cast("decimal(10,2)").alias("price"),
                  (_pick(seed, "quantity", seq, 100) + 1).cast("int").alias("quantity"),
                  F.when(_pick(seed, "side", seq, 2) == 0, F.lit("buy")).otherwise(F.lit("sell"))
                  .alias("trade_type"),
                  F.date_format(F.date_add(F.lit(START_DATE).cast("date"),
                                           F.floor(second / 86400).cast("int")), "yyyy-MM-dd")
                  .alias("trade_date"),
                  F.format_string("%02d:%02d:%02d", F.floor(day_second / 3600).cast("int"),
                                  F.floor(F.pmod(day_second, F.lit(3600)) / 60).cast("int"),
                                  F.pmod(day_second, F.lit(60)).cast("int")).alias("trade_time"),
              ))
    return trades
