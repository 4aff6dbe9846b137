"""The submitted job and the trade feed as running streams, stopped and started again."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tradeflow import submit
from tradeflow.plans import service_jobs
from tradeflow.sources import tables
from tradeflow.streaming import feed


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_the_job_resubmitted_changes_nothing(spark, small_dir, tmp_path, capfd):
    records = tables.trade_messages(spark, small_dir)
    records.where("msg_offset < 100").coalesce(1).write.parquet(f"{tmp_path}/topic")
    topic = records.first()["topic"]
    args = submit.arguments([topic, "--export", f"{tmp_path}/topic", "--tables", f"{tmp_path}/tables", "--until-read", "--shown", "3",
                             "--format", "ranked_stocks=orc", "--option", "ranked_stocks.compression=zlib"])
    first = _rows(submit.table_rows(spark, submit.run(spark, args)))
    assert "msg_offset" in capfd.readouterr().out
    assert len(first) == 6 and all(rows > 0 for _, rows in first)
    assert list((tmp_path / "tables" / "ranked").rglob("*.zlib.orc"))
    assert _rows(submit.table_rows(spark, submit.run(spark, args))) == first


def test_submitted_records_leave_their_payload_behind_unless_rejected(spark, small_dir, monkeypatch):
    held, write = [], service_jobs.write_batch_results

    def watched(store, parsed, *args, **options):
        held.append((parsed.where("reject_reason is null and msg_value is not null").count(),
                     parsed.where("reject_reason is not null and msg_value is not null").count()))
        write(store, parsed, *args, **options)
        rejected = store.quarantine.read(spark).where("msg_value is not null").count()
        assert held[0][1] == rejected > 0

    monkeypatch.setattr(service_jobs, "write_batch_results", watched)
    service_jobs.submit_trade_job(spark, small_dir)
    assert [valid for valid, _ in held] == [0]


def test_a_failing_part_ends_the_job(spark, small_dir, tmp_path):
    tables.trade_messages(spark, small_dir).limit(20).coalesce(1).write.parquet(f"{tmp_path}/topic")
    args = submit.arguments(["equity.trades", "--export", f"{tmp_path}/topic", "--tables", f"{tmp_path}/tables", "--format",
                             "rollup_stocks=no_such_format"])
    with pytest.raises(Exception, match="no_such_format"):
        submit.run(spark, args)
