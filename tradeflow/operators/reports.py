"""Chart datasets of the trade dashboard, aggregated in Spark.

Each function takes a trade frame (the ledger, or a stored result table) and returns
the small dataset a chart draws; no trade rows are collected.  Distributions are
computed from per-(side, price) counts, so quantiles, whiskers and kernel densities
work on a table bounded by the number of distinct prices, not by the number of trades.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.means import exact_mean
from tradeflow.operators.aggregates import with_root
from tradeflow.operators.aggregates import pivot_average
from tradeflow.schema import SIDES

SERIES = tuple(f"avg_price_{s}" for s in SIDES)


def price_total_by_date_side(trades: DataFrame) -> DataFrame:
    """``(trade_date, trade_type, trades, total_price)``: stacked-bar heights."""
    return trades.groupBy("trade_date", "trade_type").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("price").cast("decimal(20,2)").alias("total_price"))


def long_series(wide: DataFrame, ids: list[str], series: tuple[str, ...] = SERIES) -> DataFrame:
    """``(*ids, series, value)``: one row per id and series column; nulls are kept."""
    pairs = F.array(*[F.struct(F.lit(s).alias("series"), F.col(s).cast("double").alias("value"))
                      for s in series])
    return wide.select(*ids, F.inline(pairs))


def stacked_series(wide: DataFrame, ids: list[str], series: tuple[str, ...] = SERIES) -> DataFrame:
    """``long_series`` plus ``stacked``: the running total in series order, null as 0."""
    pairs, running = [], F.lit(0.0)
    for s in series:
        running = running + F.coalesce(F.col(s).cast("double"), F.lit(0.0))
        pairs.append(F.struct(F.lit(s).alias("series"), F.col(s).cast("double").alias("value"),
                              running.alias("stacked")))
    return wide.select(*ids, F.inline(F.array(*pairs)))


def buy_sell_daily(trades: DataFrame) -> DataFrame:
    """Buy and sell mean price per trade date, as two long-form series."""
    dated = trades.where(F.col("trade_date").isNotNull())
    return long_series(pivot_average(dated, ["trade_date"]), ["trade_date"])


def point_counts(ranked: DataFrame) -> DataFrame:
    """``(trade_type, quantity, price, n)``: scatter points with their multiplicity."""
    return ranked.groupBy("trade_type", "quantity", "price").agg(F.count(F.lit(1)).alias("n"))


def side_share(overall: DataFrame) -> DataFrame:
    """Each side's summed overall means and its share of the sum over all sides."""
    totals = overall.groupBy("trade_type").agg(F.sum("avg_price_overall").alias("total"))
    grand = totals.agg(F.sum("total").alias("_grand"))
    return (totals.crossJoin(F.broadcast(grand))
            .select("trade_type", "total", F.try_divide(F.col("total"), F.col("_grand")).alias("share")))


def quantity_histogram(trades: DataFrame, width: int = 10, origin: int = 1) -> DataFrame:
    """``(bin, lo, hi, n)`` over non-null quantities in bins of ``width`` from ``origin``."""
    q = F.col("quantity").cast("long")
    b = F.floor((q - F.lit(origin)) / F.lit(width)).cast("long")
    return (trades.where(F.col("quantity").isNotNull()).groupBy(b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("bin", (F.lit(origin) + F.col("bin") * width).cast("long").alias("lo"),
                    (F.lit(origin) + F.col("bin") * width + width - 1).cast("long").alias("hi"), "n"))


def price_counts(trades: DataFrame) -> DataFrame:
    """``(trade_type, x, w)``: how many trades of each side have each non-null price."""
    return (trades.where(F.col("price").isNotNull())
            .groupBy("trade_type", F.col("price").cast("double").alias("x"))
            .agg(F.count(F.lit(1)).alias("w")))


def _quartiles(counts: DataFrame, cell: int = 1000) -> DataFrame:
    """Exact interpolated quartiles, min, max and n per side from price counts.

    Prices are counted in cells ``cell`` wide.  Running totals over a side's cells, and over
    the prices of one cell, give every price its ranks, so no task holds all prices of a side.
    """
    placed = counts.withColumn("_cell", F.floor(F.col("x") / cell))
    cells = placed.groupBy("trade_type", "_cell").agg(F.sum("w").alias("_in"))
    side = Window.partitionBy("trade_type")
    before = F.sum("_in").over(side.orderBy("_cell")) - F.col("_in")
    c = cells.select("trade_type", "_cell", before.alias("_before"), F.sum("_in").over(side).alias("n")).alias("c")
    within = F.sum("w").over(Window.partitionBy("trade_type", "_cell").orderBy("x"))
    p = placed.withColumn("_upto", within).alias("p")
    ranked = p.join(c, F.col("p.trade_type").eqNullSafe(F.col("c.trade_type")) & (F.col("p._cell") == F.col("c._cell"))
                    ).select("p.trade_type", "x", "w", "n", (F.col("_before") + F.col("_upto")).alias("_upto"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_upto") > rank) & (F.col("_upto") - F.col("w") <= rank), F.col("x")))

    ends = []
    for k in (1, 2, 3):
        rank = (F.col("n") - 1) * k / 4
        ends += [at(F.floor(rank)).alias(f"_low{k}"), at(F.ceil(rank)).alias(f"_high{k}")]
    stats = ranked.groupBy("trade_type").agg(F.max("n").alias("n"), F.min("x").alias("min"), F.max("x").alias("max"), *ends)

    def quartile(k: int) -> Column:
        part = F.pmod((F.col("n") - 1) * k, F.lit(4)) / 4
        return F.col(f"_low{k}") * (1 - part) + F.col(f"_high{k}") * part

    return stats.select("trade_type", "n", "min", quartile(1).alias("q1"), quartile(2).alias("median"),
                        quartile(3).alias("q3"), "max")


def price_box(trades: DataFrame) -> DataFrame:
    """Box-plot statistics per side: quartiles, whiskers within 1.5 IQR, outlier count."""
    counts = price_counts(trades)
    stats = _quartiles(counts).withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = stats.select(
        "trade_type", (F.col("q1") - 1.5 * F.col("iqr")).alias("_lo"),
        (F.col("q3") + 1.5 * F.col("iqr")).alias("_hi"))
    c = counts.alias("c")
    f = fences.alias("f")
    joined = c.join(f, F.col("c.trade_type").eqNullSafe(F.col("f.trade_type")))
    whiskers = joined.groupBy(F.col("c.trade_type").alias("trade_type")).agg(
        F.min(F.when(F.col("x") >= F.col("_lo"), F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= F.col("_hi"), F.col("x"))).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((F.col("x") < F.col("_lo")) | (F.col("x") > F.col("_hi")), F.col("w"))),
                   F.lit(0)).cast("long").alias("outliers"))
    s, w = stats.alias("s"), whiskers.alias("w")
    return s.join(w, F.col("s.trade_type").eqNullSafe(F.col("w.trade_type"))).select(
        F.col("s.trade_type").alias("trade_type"), "n", "min", "q1", "median", "q3", "max",
        "lower_whisker", "upper_whisker", "outliers")


def price_box_approx(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per side (rank error about n / accuracy); n, min, max exact."""
    x = F.col("price").cast("double")
    q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
    return (trades.where(F.col("price").isNotNull()).groupBy("trade_type")
            .agg(F.count(F.lit(1)).alias("n"), F.min(x).alias("min"), q.alias("_q"), F.max(x).alias("max"))
            .select("trade_type", "n", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"), "max"))


def approx_quartiles_by(trades: DataFrame, keys: list[str], accuracy: int = 1_000) -> DataFrame:
    """Approximate price quartiles per ``keys``, keeping the price type; n, min, max exact."""
    q = F.percentile_approx(F.col("price"), [0.25, 0.5, 0.75], accuracy)
    return (trades.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.min("price").alias("min"), q.alias("_q"),
                 F.max("price").alias("max"))
            .select(*keys, "n", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"), "max"))


def price_quantity_grid(trades: DataFrame, bins: int = 10) -> DataFrame:
    """Counts on a ``bins`` x ``bins`` grid of prices 100..200 and quantities 1..100."""
    p, q = F.col("price"), F.col("quantity")
    inside = p.between(F.lit(100), F.lit(200)) & q.between(F.lit(1), F.lit(100))
    pb = F.least(F.floor((p - 100) / (100 / bins)), F.lit(bins - 1)).cast("int")
    qb = F.least(F.floor((q - 1) / (100 / bins)), F.lit(bins - 1)).cast("int")
    return (trades.where(inside).groupBy(pb.alias("price_bin"), qb.alias("quantity_bin"))
            .agg(F.count(F.lit(1)).alias("n")))


def price_quantity_corr(trades: DataFrame) -> DataFrame:
    """Pearson correlation of price and quantity; null below 2 rows or for a constant."""
    x, y = F.col("price").cast("double"), F.col("quantity").cast("double")
    both = trades.where(F.col("price").isNotNull() & F.col("quantity").isNotNull())
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))  # rounding leaves a constant some deviation
    return both.agg(F.count(F.lit(1)).alias("n"),
                    F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))).alias("corr"))


def ohlc(trades: DataFrame) -> DataFrame:
    """Open, high, low, close per stock and date, in (trade_time, trade_id) order."""
    known = trades.where(F.col("stock").isNotNull() & F.col("trade_date").isNotNull()
                         & F.col("trade_time").isNotNull() & F.col("price").isNotNull())
    when = F.struct("trade_time", "trade_id")
    return known.groupBy("stock", "trade_date").agg(
        F.count(F.lit(1)).alias("trades"),
        F.min_by("price", when).alias("open_price"), F.max("price").alias("high_price"),
        F.min("price").alias("low_price"), F.max_by("price", when).alias("close_price"))


def _with_parent(tree: DataFrame, value: str) -> DataFrame:
    """Join each rollup node of (trade_type, stock) to its parent's ``value``."""
    # A node's parent is found by level and side; the root's level has no side to compare.
    side = F.when(F.col("level") == 0, F.struct("trade_type"))
    parents = tree.where(F.col("level") > 0).select(
        F.when(F.col("level") == 1, 0).otherwise(1).alias("_child"),
        F.when(F.col("level") == 1, F.struct("trade_type")).alias("_side"), F.col(value).alias("_pv"))
    return tree.join(parents, (F.col("level") == F.col("_child")) & side.eqNullSafe(F.col("_side")), "left")


def quantity_hierarchy(trades: DataFrame) -> DataFrame:
    """Total quantity by side, then stock within side, with each node's share of its parent."""
    total = F.sum("quantity").cast("long").alias("quantity")
    tree = with_root(trades.rollup("trade_type", "stock").agg(F.grouping_id().cast("int").alias("level"), total), trades, [total])
    joined = _with_parent(tree, "quantity")
    share = F.when(F.col("level") < 3, F.try_divide(F.col("quantity").cast("double"), F.col("_pv")))
    return joined.select("trade_type", "stock", "level", "quantity", share.alias("share_of_parent"))


def price_hierarchy(trades: DataFrame) -> DataFrame:
    """Mean price by side, then stock within side; parents average their trades."""
    figures = [F.count(F.lit(1)).alias("trades"), exact_mean(F.col("price")).alias("avg_price")]
    return with_root(trades.rollup("trade_type", "stock").agg(F.grouping_id().cast("int").alias("level"), *figures), trades, figures)


def daily_price_sketches(trades: DataFrame, k: int = 1000) -> DataFrame:
    """One mergeable summary of the prices of every stock and trade date, a few kilobytes each.

    ``k`` sets the size of a summary and its error: about 0.3 % of the number of trades, by rank.
    """
    cents = (F.col("price") * 100).cast("long")
    return trades.groupBy("stock", "trade_date").agg(F.count("price").alias("n"), F.kll_sketch_agg_bigint(cents, F.lit(k)).alias("prices"))


def quartiles_of_ranges(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Price quartiles per stock and range (``first_date``, ``last_date``) from daily summaries alone."""
    days = ranges.distinct().withColumn("trade_date", F.explode(F.sequence("first_date", "last_date")))
    merged = sketches.join(days, "trade_date").groupBy("first_date", "last_date", "stock").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_bigint("prices").alias("prices"))
    found = F.kll_sketch_get_quantile_bigint("prices", F.array(*map(F.lit, (0.25, 0.5, 0.75))))
    return merged.withColumn("cents", found).select(
        "first_date", "last_date", "stock", "n",
        *[(F.col("cents")[k] / F.lit(100).cast("decimal(3,0)")).cast("decimal(10,2)").alias(name) for k, name in enumerate(("q1", "median", "q3"))])


def price_density(trades: DataFrame, points: int = 50) -> DataFrame:
    """Gaussian kernel density of prices per side on ``points`` evenly spaced points.

    Bandwidth ``0.9 * min(sd, iqr / 1.34) * n ** -0.2`` (Silverman's rule); density is
    null when a side has fewer than 2 prices or the bandwidth is 0.
    """
    counts = price_counts(trades)
    spread = (trades.where(F.col("price").isNotNull()).groupBy("trade_type")
              .agg(F.stddev_samp(F.col("price").cast("double")).alias("sd")))
    q = _quartiles(counts).alias("q")
    s = spread.alias("s")
    stats = q.join(s, F.col("q.trade_type").eqNullSafe(F.col("s.trade_type"))).select(
        F.col("q.trade_type").alias("trade_type"), "n", "min", "max", "sd",
        (F.col("q3") - F.col("q1")).alias("iqr"))
    h = 0.9 * F.least(F.col("sd"), F.col("iqr") / 1.34) * F.pow(F.col("n").cast("double"), -0.2)
    grid = stats.select(
        "trade_type", "n", h.alias("h"), F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
        "min", "max").select(
        "trade_type", "n", "h", "point",
        (F.col("min") + F.col("point") * (F.col("max") - F.col("min")) / (points - 1)).alias("price_point"))
    g = grid.alias("g")
    c = counts.alias("c")
    z = (F.col("g.price_point") - F.col("c.x")) / F.col("g.h")
    kernel = F.col("c.w") * F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    usable = (F.col("g.n") >= 2) & (F.col("g.h") > 0)
    dens = (g.join(c, F.col("g.trade_type").eqNullSafe(F.col("c.trade_type")))
            .groupBy(F.col("g.trade_type").alias("trade_type"), "g.point", "g.price_point", "g.n", "g.h")
            .agg(F.sum(F.when(usable, kernel)).alias("_k")))
    return dens.select("trade_type", "point", "price_point",
                       F.when((F.col("n") >= 2) & (F.col("h") > 0),
                              F.col("_k") / (F.col("n") * F.col("h"))).alias("density"))


def vwap_by(trades: DataFrame, keys: list[str]) -> DataFrame:
    """Quantity-weighted and plain mean price per ``keys``; null where no weight is left."""
    both = F.col("price").isNotNull() & F.col("quantity").isNotNull()
    worth = F.sum(F.when(both, F.col("price") * F.col("quantity")))
    return trades.groupBy(*keys).agg(
        F.try_divide(worth.cast("double"), F.sum(F.when(both, F.col("quantity"))).cast("double")).alias("vwap"),
        exact_mean(F.col("price")).alias("avg_price"))


def net_order_flow(trades: DataFrame) -> DataFrame:
    """Shares bought, sold and their running difference per stock and trade date."""
    def shares(side: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("trade_type") == side, F.col("quantity"))), F.lit(0)).cast("long")

    known = F.col("trade_date").isNotNull() & F.col("quantity").isNotNull() & F.col("trade_type").isin("buy", "sell")
    net = F.col("bought") - F.col("sold")
    return (trades.where(known).groupBy("stock", "trade_date")
            .agg(shares("buy").alias("bought"), shares("sell").alias("sold"))
            .select("*", net.alias("net"), F.sum(net).over(
                Window.partitionBy("stock").orderBy("trade_date")).alias("running_net")))


def daily_returns(bars: DataFrame) -> DataFrame:
    """Each bar's close compared with the stock's previous bar."""
    days = Window.partitionBy("stock").orderBy("trade_date")
    change = F.col("close_price") - F.col("prev_close")
    return (bars.select("stock", "trade_date", F.lag("trade_date").over(days).alias("prev_date"),
                        F.lag("close_price").over(days).alias("prev_close"), "close_price")
            .where(F.col("prev_date").isNotNull())
            .select("*", change.cast("decimal(11,2)").alias("price_change"),
                    F.try_divide(change.cast("double"), F.col("prev_close").cast("double")).alias("daily_return")))
