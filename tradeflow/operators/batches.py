"""Micro-batch membership from the stream job's offset log.

Batch ``b`` of a topic partition holds the offsets from batch ``b-1``'s end offset (0
for the first batch) up to its own, exclusive.  Records at or past the last logged end
offset form one final batch, numbered one past the last logged batch, per partition.

Records are matched to their batch by a bucketed range join: every batch range is
split into offset buckets, records are keyed by ``(partition, bucket)`` and joined on
that key, then filtered to the range.  Buckets are about as wide as the batches are long,
so a record is compared with few ranges, a range yields few rows, and no partition is
funnelled into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def batch_ranges(offset_log: DataFrame, records: DataFrame) -> DataFrame:
    """``(batch_id, msg_partition, start_offset, end_offset, committed)`` for every batch.

    Logged batches come from ``offset_log``; the final batch of each partition ends
    one past the partition's largest record offset (or at its start when empty).
    """
    w = Window.partitionBy("msg_partition").orderBy("batch_id")
    logged = offset_log.select(
        "batch_id", "msg_partition",
        F.coalesce(F.lag("end_offset").over(w), F.lit(0).cast("long")).alias("start_offset"),
        "end_offset", "committed",
    )
    last = offset_log.groupBy("msg_partition").agg(
        F.max_by("end_offset", "batch_id").alias("start_offset"))
    next_batch = offset_log.agg((F.max("batch_id") + 1).alias("batch_id"))
    tops = records.groupBy("msg_partition").agg((F.max("msg_offset") + 1).alias("top"))
    final = (last.join(tops, "msg_partition", "full_outer")
             .crossJoin(F.broadcast(next_batch))
             .select(
                 F.coalesce("batch_id", F.lit(0).cast("long")).alias("batch_id"),
                 "msg_partition",
                 F.coalesce("start_offset", F.lit(0).cast("long")).alias("start_offset"),
                 F.greatest(F.coalesce("start_offset", F.lit(0).cast("long")),
                            F.coalesce("top", F.lit(0).cast("long"))).alias("end_offset"),
                 F.lit(False).alias("committed")))
    return logged.unionByName(final)


def assign_batches(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """``records`` with the ``batch_id`` whose offset range holds each record."""
    ranges = ranges.where(F.col("end_offset") > F.col("start_offset"))
    # The mean length of the ranges, as a power of two: a range then lies in about two buckets and a
    # bucket in about two ranges, however long the batches are.
    length = F.avg(F.col("end_offset") - F.col("start_offset"))
    bits = F.broadcast(ranges.agg(F.coalesce(F.ceil(F.log2(length)), F.lit(0)).cast("int").alias("_bits")))
    b = (ranges.crossJoin(bits)
         .select("batch_id", "msg_partition", "start_offset", "end_offset",
                 F.explode(F.sequence(F.expr("shiftright(start_offset, _bits)"), F.expr("shiftright(end_offset - 1, _bits)")))
                 .alias("_bucket")).alias("b"))
    keyed = records.crossJoin(bits).withColumn("_bucket", F.expr("shiftright(msg_offset, _bits)"))
    joined = keyed.alias("r").join(
        b,
        (F.col("r.msg_partition") == F.col("b.msg_partition"))
        & (F.col("r._bucket") == F.col("b._bucket"))
        & (F.col("r.msg_offset") >= F.col("b.start_offset"))
        & (F.col("r.msg_offset") < F.col("b.end_offset")),
        "inner",
    )
    return joined.select(*[F.col(f"r.{c}") for c in records.columns], F.col("b.batch_id").alias("batch_id"))


def batch_manifest(ranges: DataFrame, assigned: DataFrame) -> DataFrame:
    """Per batch and partition: offset range, record count and valid-record count.

    ``assigned`` is a parsed record frame with ``batch_id`` and ``reject_reason``.
    """
    counts = assigned.groupBy("batch_id", "msg_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("valid_records"))
    return (ranges.join(counts, ["batch_id", "msg_partition"], "left")
            .select("batch_id", "msg_partition", "start_offset", "end_offset",
                    F.coalesce("records", F.lit(0).cast("long")).alias("records"),
                    F.coalesce("valid_records", F.lit(0).cast("long")).alias("valid_records"),
                    "committed"))
