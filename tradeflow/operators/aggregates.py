"""Grouped means, buy/sell pivots, rollups and cubes.

Every mean is exact (decimal sum over count, as a double).  Pivots are conditional
aggregates, one column per listed side, so they take one shuffle and also run on a
stream, where ``groupBy().pivot()`` is refused.  Rollups and cubes report their
``level`` (Spark's grouping id) so a null side group is told from a subtotal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.means import exact_mean
from tradeflow.schema import SIDES


def average_by(df: DataFrame, keys: Sequence[str], measure: str = "price",
               name: str = "avg_price") -> DataFrame:
    """Exact mean of ``measure`` per ``keys``; null keys form their own groups."""
    return df.groupBy(*keys).agg(exact_mean(F.col(measure)).alias(name))


def pivot_columns(on: str = "trade_type", values: Sequence[str] = SIDES,
                  measure: str = "price", prefix: str = "avg_price_") -> list[Column]:
    """Aggregate expressions: the exact mean of ``measure`` where ``on`` equals each value."""
    return [exact_mean(F.when(F.col(on) == F.lit(v), F.col(measure))).alias(f"{prefix}{v}")
            for v in values]


def pivot_average(df: DataFrame, keys: Sequence[str], on: str = "trade_type",
                  values: Sequence[str] = SIDES, measure: str = "price") -> DataFrame:
    """One row per ``keys`` with an exact mean column per listed value of ``on``.

    Rows with other values of ``on`` add to no column but still give their key a row.
    """
    return df.groupBy(*keys).agg(*pivot_columns(on, values, measure))


def with_root(tree: DataFrame, df: DataFrame, aggregates: Sequence[Column], root: int = 3) -> DataFrame:
    """A rollup or cube ``tree`` of ``df`` with its total, which Spark leaves out when ``df`` is empty."""
    total = df.agg(*aggregates).withColumn("level", F.lit(root))
    return tree.where(F.col("level") != root).unionByName(total, allowMissingColumns=True).select(*tree.columns)


def rollup_average(df: DataFrame, keys: Sequence[str], measure: str = "price") -> DataFrame:
    """Exact means per ``keys`` and per each prefix of them, with ``level``."""
    mean = exact_mean(F.col(measure)).alias("avg_price")
    return with_root(df.rollup(*keys).agg(F.grouping_id().cast("int").alias("level"), mean), df, [mean], 2 ** len(keys) - 1)


def cube_average(df: DataFrame, keys: Sequence[str], measure: str = "price") -> DataFrame:
    """Exact means for every combination of ``keys`` subtotals, with ``level``."""
    mean = exact_mean(F.col(measure)).alias("avg_price")
    return with_root(df.cube(*keys).agg(F.grouping_id().cast("int").alias("level"), mean), df, [mean], 2 ** len(keys) - 1)
