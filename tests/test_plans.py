"""Plan shapes: no Python evaluation, pruned scans, no single-task window over trades."""

from __future__ import annotations

import pytest

from tradeflow.plans import batch_jobs, ledger_jobs, record_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [ledger_jobs.avg_by_side, ledger_jobs.rollup_date_side,
                                 ledger_jobs.overall_avg, ledger_jobs.price_box, ledger_jobs.ohlc,
                                 batch_jobs.pivot_by_stock_per_batch, record_jobs.parse_trades])
def test_no_python_evaluation(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(ledger_jobs.quantity_histogram(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "trade_messages" in line]
    assert scans
    for line in scans:
        assert "msg_key" not in line and "topic" not in line


def test_whole_frame_mean_does_not_gather_trades(spark, small_dir):
    plan = _plan(ledger_jobs.overall_avg(spark, small_dir))
    assert "Window" not in plan
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastHashJoin" in plan


def test_rank_uses_range_partitioning(spark, small_dir):
    plan = _plan(ledger_jobs.rank_by_price(spark, small_dir))
    assert "rangepartitioning" in plan.lower() or "Scan ExistingRDD" in plan
