"""Streaming jobs against their batch forms, over several micro-batches and a restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tradeflow.operators import ledger, records
from tradeflow.sources import tables
from tradeflow.streaming import jobs


@pytest.fixture(scope="module")
def topic_dir(small_dir):
    """The small topic export cut into four files, one micro-batch each."""
    folder = tempfile.mkdtemp(prefix="topic-")
    table = pq.read_table(os.path.join(small_dir, "trade_messages.parquet"))
    step = (table.num_rows + 3) // 4
    for i in range(4):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
    return folder


def _batch_ledger(spark, small_dir):
    conformed = records.conform(records.valid_records(
        records.parse_records(tables.trade_messages(spark, small_dir))))
    return ledger.apply_records(tables.stored_trades(spark, small_dir), conformed)


def test_restart_leaves_tables_as_one_run(spark, small_dir):
    from tradeflow.plans import batch_jobs, stream_jobs
    resumed = stream_jobs.resume_tables(spark, small_dir)
    whole = batch_jobs.replay_batches(spark, small_dir)
    for name in ("ledger", "quarantine", "pivot", "daily", "ranked", "overall"):
        a = getattr(resumed, name).read(spark).drop("batch_id")
        b = getattr(whole, name).read(spark).drop("batch_id")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
