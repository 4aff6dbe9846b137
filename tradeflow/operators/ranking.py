"""Row numbering within groups, top-k and whole-frame means attached to rows.

``rank_within`` numbers rows by a global range-partitioned sort instead of a window
partitioned by the group: a window would send a whole side (half of all trades) to
one task, and adaptive execution cannot split a window partition.  The sort spreads
every group over as many tasks as its size needs; each task then knows each row's
position, and a small table of per-task group counts, prefix-summed, turns positions
into gapless numbers.  The sorted, position-tagged rows are checkpointed so that both
passes see the same placement even if a task is re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.means import exact_mean
from tradeflow.session import checkpoint_root


#: Offsets or means that are handed to every task at most; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def _sort_keys(group: Sequence[str], order: Sequence[str | Column]) -> list[Column]:
    keys = [F.col(c).asc_nulls_first() for c in group]
    keys += [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    return keys


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                name: str = "rank", partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Add ``name``: 1, 2, 3 ... within each ``group`` by ``order`` (nulls first).

    ``order`` must make rows of a group distinct for the numbering to be
    deterministic.  Null group values form a group of their own.  ``kind`` is the number's type.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = _sort_keys(group, order)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_task", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = placed.groupBy("_task", *group).agg(F.min("_pos").alias("_first"),
                                                  F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(*[F.col(c) for c in group]).orderBy("_task")
         .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_task", *group, "_first",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before")).checkpoint(eager=True)
    # About one offset per task and per group.  While they are few, the sorted rows stay where they are.
    if offsets.count() <= BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    offsets = offsets.alias("o")
    joined = placed.alias("p").join(offsets, _join_cond(group), "inner")
    number = (F.col("o._before") + F.col("p._pos") - F.col("o._first") + 1).cast(kind)
    return joined.select(*[F.col(f"p.{c}") for c in df.columns], number.alias(name))


def _join_cond(group: Sequence[str]) -> Column:
    cond = F.col("p._task") == F.col("o._task")
    for c in group:
        cond = cond & F.col(f"p.{c}").eqNullSafe(F.col(f"o.{c}"))
    return cond


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], k: int,
          name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.

    Written as ``row_number() <= k`` so Spark keeps only ``k`` rows per group in each
    task before the shuffle (window group limit); a hot group costs no more than any.
    """
    w = Window.partitionBy(*group).orderBy(*_sort_keys((), order))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def with_group_average(df: DataFrame, group: Sequence[str] = (), measure: str = "price",
                       name: str = "avg_price_overall") -> DataFrame:
    """Attach the exact mean of ``measure`` over each group (the whole frame by default).

    The mean is aggregated first and joined back, never computed by a window over one
    partition.  The whole-frame mean is a single row and is broadcast; per-group means
    are broadcast while they are few, so that the rows of a large group stay where they are.
    """
    means = df.groupBy(*group).agg(exact_mean(F.col(measure)).alias(name))
    if not group:
        return df.crossJoin(F.broadcast(means))
    checkpoint_root(df.sparkSession)
    means = means.checkpoint(eager=True)
    if means.count() <= BROADCAST_ROWS:
        means = F.broadcast(means)
    return df.join(means, list(group), "inner")
