"""The trade ledger: one current row per ``(stock, trade_id)``.

A trade's versions are resolved by one hash aggregation on the key that keeps the
whole row with the greatest version order (``max_by`` over a struct), so partial
aggregation runs before the shuffle and a hot ticker cannot overload a task: the key
includes the trade id.  Any record beats a stored row; among records the later in
arrival order ``(broker_ts, msg_partition, msg_offset)`` wins, and its nulls replace
earlier values.  Applying the same records twice gives the same ledger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.schema import ARRIVAL_ORDER, LEDGER_COLUMNS, LEDGER_KEY

# Version order of a ledger row: stored rows (0) lose to topic records (1); records
# are then ordered by arrival.
VERSION_ORDER = ("_source", *ARRIVAL_ORDER)
TRADE_VALUES = ("price", "quantity", "trade_type", "trade_date", "trade_time")


def latest_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row whose ``order`` tuple is greatest, taken whole.

    ``columns`` are the non-key columns to keep (all others by default).
    """
    cols = [c for c in (columns or df.columns) if c not in key]
    winner = F.max_by(F.struct(*cols), F.struct(*order)).alias("_winner")
    return df.groupBy(*key).agg(winner).select(*key, *[F.col(f"_winner.{c}").alias(c) for c in cols])


def stored_versions(stored: DataFrame) -> DataFrame:
    """Stored ledger rows as versions that any record overrides."""
    return stored.select(
        "stock", F.lower("trade_id").alias("trade_id"),
        "price", "quantity", "trade_type", "trade_date", "trade_time",
        F.lit(0).alias("_source"),
        F.lit(None).cast(T.TimestampType()).alias("broker_ts"),
        F.lit(None).cast(T.IntegerType()).alias("msg_partition"),
        F.lit(None).cast(T.LongType()).alias("msg_offset"),
    )


def record_versions(conformed: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Conformed topic records as ledger versions ordered by arrival."""
    return conformed.select(*LEDGER_COLUMNS, F.lit(1).alias("_source"), *ARRIVAL_ORDER, *extra)


def apply_records(stored: DataFrame, conformed: DataFrame) -> DataFrame:
    """The ledger after upserting ``conformed`` records into ``stored`` rows."""
    versions = stored_versions(stored).unionByName(record_versions(conformed))
    return latest_by_key(versions, LEDGER_KEY, VERSION_ORDER, LEDGER_COLUMNS)


def clean_ticker(stock: Column) -> Column:
    """``stock`` in plain ASCII capitals, without white space around it."""
    wide = "".join(map(chr, range(0xFF01, 0xFF5F)))
    plain = "".join(chr(ord(c) - 0xFEE0) for c in wide)
    small = "abcdefghijklmnopqrstuvwxyz"
    text = F.translate(stock, wide + small, plain.upper() + small.upper())
    return F.regexp_replace(text, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def repair_tickers(stored: DataFrame, conformed: DataFrame, symbols: DataFrame) -> DataFrame:
    """The ledger under the tickers of ``symbols``, with ``listed``; rows that fall together merge.

    A stock that is no symbol takes the symbol that its cleaned text spells, if any.  Versions
    merge as in ``apply_records``; among stored rows alone the one already under the symbol
    wins, then the smallest original stock.
    """
    versions = stored_versions(stored).unionByName(record_versions(conformed))
    names = symbols.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    named = (versions.join(names.withColumnRenamed("symbol", "_own"), F.col("stock") == F.col("_own"), "left")
             .withColumn("_clean", clean_ticker(F.col("stock")))
             .join(names.withColumnRenamed("symbol", "_meant"), F.col("_clean") == F.col("_meant"), "left")
             .withColumn("_symbol", F.coalesce("_own", "_meant")))
    order = F.struct(-F.col("_source"), -F.unix_micros("broker_ts"), -F.col("msg_partition"), -F.col("msg_offset"),
                     F.col("_own").isNull(), "stock")
    return (named.groupBy(F.coalesce("_symbol", "stock").alias("_stock"), "trade_id",
                          F.col("_symbol").isNotNull().alias("listed"))
            .agg(F.min_by(F.struct(*TRADE_VALUES), order).alias("_winner"))
            .select(F.col("_stock").alias("stock"), "trade_id", "_winner.*", "listed"))


def latest_records(conformed: DataFrame) -> DataFrame:
    """The newest version of each trade among records alone, with its record identity."""
    cols = (*LEDGER_COLUMNS, "msg_partition", "msg_offset")
    return latest_by_key(conformed, LEDGER_KEY, ARRIVAL_ORDER, cols)


def _record_summary(stored: DataFrame, conformed: DataFrame) -> DataFrame:
    """Per key of either input: its stored row, newest record, copies and first/last time."""
    tagged = stored_versions(stored).unionByName(record_versions(conformed))
    is_record = F.col("_source") == 1
    values = F.struct(*TRADE_VALUES)
    return tagged.groupBy(*LEDGER_KEY).agg(
        F.max(F.when(~is_record, values)).alias("stored"),
        F.max_by(F.when(is_record, values), F.when(is_record, F.struct(*ARRIVAL_ORDER))).alias("newest"),
        F.count(F.when(is_record, 1)).alias("copies"),
        F.count_distinct(F.when(is_record, F.struct(*TRADE_VALUES))).alias("versions"),
        F.min(F.when(is_record, F.col("broker_ts"))).alias("first_ts"),
        F.max(F.when(is_record, F.col("broker_ts"))).alias("last_ts"),
        F.max(~is_record).alias("in_store"),
    )


def ledger_changes(stored: DataFrame, conformed: DataFrame) -> DataFrame:
    """Classify every key as ``inserted``, ``updated`` or ``unchanged`` by the records.

    ``versions`` counts the valid records of the key (0 when never re-sent).
    """
    s = _record_summary(stored, conformed)
    differs = F.lit(False)
    for c in TRADE_VALUES:
        differs = differs | ~F.col(f"newest.{c}").eqNullSafe(F.col(f"stored.{c}"))
    change = (F.when(~F.col("in_store"), F.lit("inserted"))
              .when((F.col("copies") > 0) & differs, F.lit("updated"))
              .otherwise(F.lit("unchanged")))
    return s.select(*LEDGER_KEY, change.alias("change"), F.col("copies").alias("versions"))


def redelivered(stored: DataFrame, conformed: DataFrame) -> DataFrame:
    """Trades delivered more than once: two or more records, or a record of a stored trade.

    ``versions`` counts distinct value tuples among the copies, null equal to null.
    """
    s = _record_summary(stored, conformed)
    return (s.where((F.col("copies") >= 2) | ((F.col("copies") >= 1) & F.col("in_store")))
            .select(*LEDGER_KEY, "copies", "versions", "first_ts", "last_ts", "in_store"))
