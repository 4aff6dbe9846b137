"""Restarting the stream job after it stopped in the middle of a batch.

The offset log says, per partition, where every batch ended and whether it was
committed.  A restart resumes each partition at the end of the last committed batch,
re-runs the uncommitted batch with exactly its logged offsets (so its outputs equal
a first run) and then reads the rest of the topic.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.operators import batches


def resume_plan(offset_log: DataFrame, records: DataFrame) -> DataFrame:
    """Per partition: ``resume_offset``, ``redo_batch_id``, ``redo_records``, ``pending_records``."""
    committed = F.col("committed")
    per = offset_log.groupBy("msg_partition").agg(
        F.max_by(F.when(committed, F.col("end_offset")), F.when(committed, F.col("batch_id")))
        .alias("_done_end"),
        F.min(F.when(~committed, F.col("batch_id"))).alias("redo_batch_id"),
        F.min_by(F.when(~committed, F.col("end_offset")), F.when(~committed, F.col("batch_id")))
        .alias("_redo_end"))
    plan = per.select(
        "msg_partition",
        F.coalesce("_done_end", F.lit(0).cast("long")).alias("resume_offset"),
        "redo_batch_id",
        F.coalesce("_redo_end", F.coalesce("_done_end", F.lit(0).cast("long"))).alias("_redo_end"))
    # Offsets are dense from 0, but the records present are what counts as pending.  They are counted
    # where they are read, against one row per partition.
    ends = F.broadcast(plan.select("msg_partition", "_redo_end"))
    later = (records.join(ends, "msg_partition").where(F.col("msg_offset") >= F.col("_redo_end"))
             .groupBy("msg_partition").agg(F.count(F.lit(1)).alias("_later")))
    return plan.join(later, "msg_partition", "left").select(
        "msg_partition", "resume_offset", "redo_batch_id",
        (F.col("_redo_end") - F.col("resume_offset")).alias("redo_records"),
        F.coalesce("_later", F.lit(0).cast("long")).alias("pending_records"))


def kafka_offsets(topic: str, offsets: dict[int, int]) -> str:
    """A ``startingOffsets`` / ``endingOffsets`` option value for one topic."""
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(offsets.items())}})


def redo_batch(ranges: DataFrame, offset_log: DataFrame) -> DataFrame:
    """The ranges of the uncommitted batch, which end at exactly its logged offsets."""
    open_ids = offset_log.where(~F.col("committed")).select("batch_id").distinct()
    return ranges.join(open_ids, "batch_id")


def pending_after(ranges: DataFrame, offset_log: DataFrame) -> DataFrame:
    """The ranges past the last logged batch, read after the redo as one batch."""
    last = offset_log.agg(F.coalesce(F.max("batch_id"), F.lit(-1)).alias("_last"))
    return ranges.crossJoin(F.broadcast(last)).where(F.col("batch_id") > F.col("_last")).drop("_last")


def read_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The records that lie in ``ranges``, with ``batch_id``.

    A restart reads the end of each partition, so the records before it are left out where they
    are read, and only the others are moved to be matched with their batch.
    """
    spans = F.broadcast(ranges.groupBy("msg_partition").agg(
        F.min("start_offset").alias("_from"), F.max("end_offset").alias("_to")))
    near = (records.join(spans, "msg_partition")
            .where((F.col("msg_offset") >= F.col("_from")) & (F.col("msg_offset") < F.col("_to"))))
    return batches.assign_batches(near.select(*records.columns), ranges)
