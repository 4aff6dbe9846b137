"""Small groups of rows streamed through Arrow batches.

Rows are dealt to tasks by a group column and sorted by it; a task then sees each group as
consecutive rows.  Callers bound the size of a group (large ones are cut into blocks first),
so a task holds one group at a time whatever its partition holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dealt(df: DataFrame, group: str, *order: str) -> DataFrame:
    """``df`` with each group in one task, its rows together and in ``order``."""
    return df.repartition(group).sortWithinPartitions(group, *order)


def grouped(batches: Iterator[pa.RecordBatch], group: str) -> Iterator[pa.Table]:
    """Each group of consecutive rows, also where it spans batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(group)).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and keys[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = keys[a]
    if held:
        yield pa.Table.from_batches(held)


def grid(df: DataFrame, key: str, limit: int) -> DataFrame:
    """``df`` dealt into parts in which every probe of a key meets every other row of the key.

    ``df`` has a boolean ``probe``.  A key with more than ``limit`` probes or other rows is cut
    into a grid of blocks, each pair of blocks being one ``part``, so no part grows with the
    key.  Keys with only one kind of row are dropped.
    """
    sizes = (df.groupBy(key).agg(F.count_if("probe").alias("down"), F.count_if(~F.col("probe")).alias("across"))
             .where("down > 0 and across > 0")
             .select(key, F.ceil(F.col("down") / limit).alias("down"), F.ceil(F.col("across") / limit).alias("across")))
    own = F.pmod(F.xxhash64(*[c for c in df.columns if c.endswith("_id")]), F.when(F.col("probe"), F.col("down"))
                 .otherwise(F.col("across")))
    others = F.when(F.col("probe"), F.col("across")).otherwise(F.col("down"))
    return (df.join(sizes, key).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1)))
            .withColumn("part", F.when(F.col("probe"), F.xxhash64(key, "own", "other"))
                        .otherwise(F.xxhash64(key, "other", "own")))
            .select("part", *df.columns))
