"""What jobs over large topics must not do: gather rows, read twice, or hold what they do not need."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tradeflow.operators import ranking, records
from tradeflow.plans import report_jobs, stream_jobs, timeline_jobs
from tradeflow.sources import tables
from tradeflow.streaming import bars


def test_mean_leaves_the_rows_of_a_large_group_in_place(spark):
    rows = spark.range(0, 4000, 1, 4).select(F.lit(0).alias("g"), F.col("id").cast("decimal(10,2)").alias("price"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        averaged = ranking.with_group_average(rows, ["g"])
        assert averaged.select(F.spark_partition_id()).distinct().count() == 4
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_only_rejected_records_keep_their_payload(spark, small_dir):
    raw = tables.trade_messages(spark, small_dir)
    kept = records.parse_for_tables(raw).where("msg_value is not null")
    assert kept.where("reject_reason is null").count() == 0
    whole = records.rejected_records(records.parse_records(raw, keep=("msg_value",))).where("msg_value is not null")
    assert kept.count() == whole.count() > 0


@pytest.mark.parametrize("job", [stream_jobs.restart_without_checkpoint, stream_jobs.replay_from_earliest])
def test_records_for_several_tables_are_parsed_once(spark, small_dir, monkeypatch, job):
    persisted, write = [], stream_jobs.write_batch_results

    def watched(store, parsed, *args, **options):
        persisted.append(parsed.storageLevel.useMemory)
        write(store, parsed, *args, **options)

    monkeypatch.setattr(stream_jobs, "write_batch_results", watched)
    job(spark, small_dir)
    assert persisted and all(persisted)


@pytest.mark.parametrize("job,times", [(timeline_jobs.stored_average_audit, 2), (report_jobs.report_refresh, 1),
                                       (stream_jobs.restart_without_checkpoint, 1)])
def test_topic_is_not_parsed_for_every_table(spark, small_dir, monkeypatch, job, times):
    parse, calls = records.parse_payload, []

    def counted(*args, **options):
        calls.append(1)
        return parse(*args, **options)

    monkeypatch.setattr(records, "parse_payload", counted)
    job(spark, small_dir)
    assert len(calls) == times





def test_bars_of_a_large_batch_are_merged_block_by_block():
    # Made-up trades of 7 bars.
    n = 1000
    trades = pd.DataFrame({"stock": "S", "bar": [i % 7 * 900 for i in range(n)], "second": range(n), "arrived": range(n),
                           "msg_partition": 0, "msg_offset": range(n), "cents": [i * 37 % 101 for i in range(n)], "quantity": 1})
    blocks = list(bars.in_blocks((trades[i:i + 10] for i in range(0, n, 10)), rows=100))
    assert [len(b) for b in blocks] == [100] * 10
    pieces = []
    for block in blocks:
        pieces = bars.add_block(pieces, block)
    assert sum(map(len, pieces)) <= 14
    assert bars.merge(pd.concat(pieces)).equals(bars.merge(bars._as_parts(trades)))





def test_restart_persists_no_payloads_of_valid_records(spark, small_dir, monkeypatch):
    held, write = [], stream_jobs.write_batch_results

    def watched(store, parsed, *args, **options):
        held.append(parsed.where("reject_reason is null and msg_value is not null").count())
        write(store, parsed, *args, **options)

    monkeypatch.setattr(stream_jobs, "write_batch_results", watched)
    stream_jobs.resume_tables(spark, small_dir)
    assert held == [0, 0]
