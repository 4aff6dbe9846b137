"""What a restart reads from the topic, worked out from small offset logs."""

from __future__ import annotations

import pytest

from tradeflow.operators import batches
from tradeflow.sources import tables
from tradeflow.streaming import resume

LOG = "batch_id long, msg_partition int, end_offset long, committed boolean"


@pytest.fixture(scope="module")
def topic(spark):
    """Partition 0 with 100 records, 1 with 30, and 2 with 5, of which one is there twice."""
    rows = [(p, o) for p, n in ((0, 100), (1, 30), (2, 5)) for o in range(n)] + [(2, 4)]
    return spark.createDataFrame(rows, "msg_partition int, msg_offset long")


def _read(records, log):
    ranges = batches.batch_ranges(log, records)
    unread = resume.redo_batch(ranges, log).unionByName(resume.pending_after(ranges, log))
    return resume.read_ranges(records, unread)


def _spans(read):
    return sorted(map(tuple, read.groupBy("msg_partition", "batch_id").agg({"msg_offset": "min", "*": "count"}).select(
        "msg_partition", "batch_id", "min(msg_offset)", "count(1)").collect()))


def test_only_unread_records_are_matched_with_their_batch(spark, topic, monkeypatch):
    log = spark.createDataFrame([(0, 0, 80, True), (0, 1, 30, True), (1, 0, 90, False), (1, 1, 30, False)], LOG)
    moved, assign = [], batches.assign_batches

    def watched(records, ranges):
        moved.append(records.count())
        return assign(records, ranges)

    monkeypatch.setattr(batches, "assign_batches", watched)
    # Partition 2 is new: no batch has reached it.
    assert _spans(_read(topic, log)) == [(0, 1, 80, 10), (0, 2, 90, 10), (2, 2, 0, 6)]
    assert moved == [26]


@pytest.mark.parametrize("logged,expected", [
    ([], [(0, 0, 0, 100), (1, 0, 0, 30), (2, 0, 0, 6)]),
    ([(0, 0, 100, True), (0, 1, 30, True), (0, 2, 5, True), (0, 3, 0, True)], []),
    ([(0, 0, 40, False), (1, 0, 90, True)], [(0, 0, 0, 40), (0, 2, 90, 10), (1, 2, 0, 30), (2, 2, 0, 6)])])
def test_odd_logs(spark, topic, logged, expected):
    assert _spans(_read(topic, spark.createDataFrame(logged, LOG))) == expected


def test_plan_counts_the_records_that_are_there(spark, topic):
    log = spark.createDataFrame([(0, 0, 80, True), (0, 1, 30, True), (0, 3, 7, True), (1, 0, 90, False), (1, 4, 2, False)], LOG)
    assert sorted(map(tuple, resume.resume_plan(log, topic).collect())) == [
        (0, 80, 1, 10, 10), (1, 30, None, 0, 0), (3, 7, None, 0, 0), (4, 0, 1, 2, 0)]


def test_plan_reads_the_topic_once(spark, small_dir):
    plan = resume.resume_plan(tables.offset_log(spark, small_dir), tables.trade_messages(spark, small_dir))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan parquet" in line and "trade_messages" in line for line in text.splitlines()) == 1
