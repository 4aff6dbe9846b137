"""Running values, moving means and as-of matches over long timelines.

A window partitioned by stock would put a hot stock into one task.  Here the rows of a group are
numbered first (``rank_within``, which spreads a group over many tasks) and cut into blocks of
``BLOCK`` rows.  Windows run within a block; what a block needs from those before it is either
carried over from a small table with one row per block, or the few last rows of the block before.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.means import mean_of
from tradeflow.operators.ranking import rank_within

BLOCK = 10_000

# Aggregates whose results over two parts combine to the result over both.
_COMBINED: dict[Callable, Callable[[Column, Column], Column]] = {
    F.sum: lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
    F.max: F.greatest,
    F.min: F.least,
}


def in_blocks(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], size: int = BLOCK) -> DataFrame:
    """``df`` with ``_at``, the row's number from 0 in its ``group`` by ``order``, and its ``_block``."""
    placed = rank_within(df, group, order, "_at", kind="long").withColumn("_at", F.col("_at") - 1)
    return placed.withColumn("_block", F.floor(F.col("_at") / size))


def running(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
            values: dict[str, tuple[Callable, Column]], size: int = BLOCK) -> DataFrame:
    """``df`` with aggregates over all rows of the ``group`` up to each row.

    ``values`` names each result and gives its aggregate (``sum``, ``max`` or ``min`` of Spark's
    functions) and argument.  ``order`` must tell the rows of a group apart; group columns
    hold no nulls.
    """
    columns, keys = df.columns, [*group, "_block"]
    placed = in_blocks(df.withColumns({f"_in_{n}": c for n, (_, c) in values.items()}), group, order, size)
    blocks = placed.groupBy(*keys).agg(*[agg(f"_in_{n}").alias(f"_in_{n}") for n, (agg, _) in values.items()])
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(*keys, *[agg(f"_in_{n}").over(earlier).alias(f"_before_{n}") for n, (agg, _) in values.items()])
    within = Window.partitionBy(*keys).orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = placed.select(*columns, "_block", *[agg(f"_in_{n}").over(within).alias(f"_own_{n}") for n, (agg, _) in values.items()])
    return own.join(carried, keys).select(
        *columns, *[_COMBINED[agg](F.col(f"_before_{n}"), F.col(f"_own_{n}")).alias(n) for n, (agg, _) in values.items()])


def moving_average(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], n: int = 20,
                   measure: str = "price", size: int = BLOCK) -> DataFrame:
    """``df`` with ``moving_avg``, the exact mean of each row and the ``n - 1`` before it, and ``trades`` in it.

    The last ``n - 1`` rows of a block are copied into the next one, where they only serve as history.
    """
    size = max(size, n)
    placed = in_blocks(df, group, order, size)
    edge = F.col("_at") % size > size - n
    copied = placed.withColumn("_for", F.explode(F.when(edge, F.array("_block", F.col("_block") + 1)).otherwise(F.array("_block"))))
    last = Window.partitionBy(*group, "_for").orderBy("_at").rowsBetween(1 - n, Window.currentRow)
    means = copied.withColumns({"moving_avg": mean_of(F.sum(measure).over(last), F.count(measure).over(last)),
                                "trades": F.count(measure).over(last).cast("int")})
    return means.where(F.col("_for") == F.col("_block")).select(*df.columns, "moving_avg", "trades")


def last_opposite(trades: DataFrame) -> DataFrame:
    """Each buy and sell with the last priced trade on the other side of its stock, up to the same second.

    Trades need a date and a time.  The newest opposite trade of every second is found first, so that
    trades of one second see each other whatever their order.
    """
    moment = ["stock", "trade_date", "trade_time"]
    newest = {side: F.max(F.when((F.col("trade_type") == side) & F.col("price").isNotNull(),
                                 F.struct("trade_date", "trade_time", "trade_id", "price"))).alias(side)
              for side in ("buy", "sell")}
    seconds = trades.groupBy(*moment).agg(*newest.values())
    known = running(seconds, ["stock"], moment[1:], {f"last_{side}": (F.max, F.col(side)) for side in newest})
    other = F.when(F.col("trade_type") == "buy", F.col("last_sell")).otherwise(F.col("last_buy"))
    return (trades.join(known.drop(*newest), moment).withColumn("_other", other)
            .select("stock", "trade_id", "trade_type", "price", F.col("_other.trade_id").alias("opposite_id"),
                    F.col("_other.price").alias("opposite_price"),
                    (F.col("price") - F.col("_other.price")).alias("price_gap")))


def matched_shares(trades: DataFrame) -> DataFrame:
    """The shares sold of each stock matched with those bought, first in, first out, and their profit.

    The shares of a side are numbered through all its trades, so a trade covers a range of numbers.
    At every number where a range of either side ends, one buy and one sell overlap: the next ones to
    end.  They are found by carrying values back from the end; no ranges are compared.
    """
    numbered = running(trades, ["stock", "trade_type"], ["trade_date", "trade_time", "trade_id"],
                       {"end": (F.sum, F.col("quantity").cast("long"))})
    held = F.struct("end", (F.col("end") - F.col("quantity")).alias("begin"), "trade_id", "price")
    ends = numbered.groupBy("stock", "end").agg(*[F.min(F.when(F.col("trade_type") == side, held)).alias(f"_{side}")
                                                  for side in ("buy", "sell")])
    met = running(ends, ["stock"], [F.desc("end")], {"buy": (F.min, F.col("_buy")), "sell": (F.min, F.col("_sell"))})
    shares = F.least("buy.end", "sell.end") - F.greatest("buy.begin", "sell.begin")
    return (met.where("buy is not null and sell is not null").withColumn("shares", shares)
            .select("stock", F.col("buy.trade_id").alias("buy_id"), F.col("sell.trade_id").alias("sell_id"), "shares",
                    (F.col("shares").cast("decimal(10,0)") * (F.col("sell.price") - F.col("buy.price")))
                    .cast("decimal(20,2)").alias("profit")))
