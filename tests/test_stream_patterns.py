"""Bursts, wash trades and silences over many micro-batches and a restart, against plain Python.

All trades are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tradeflow.streaming import bursts, deliveries

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
HOUR = 3_600_000_000


def _write(spark, rows, schema, folder):
    """One file per batch of ``rows``, in order."""
    for batch in rows:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(folder)


def _trades(seed, batches=6, size=60):
    """Batches in order of arrival; trade times lag by up to 20 hours, some by over a day, some lie ahead."""
    draw, out = random.Random(seed), []
    for b in range(batches):
        batch = []
        for k in range(size):
            arrived = START + dt.timedelta(hours=6 * b, seconds=draw.randrange(20_000))
            lag = draw.choice([draw.randrange(600), draw.randrange(72_000), draw.randrange(72_000), 90_000, -60])
            made = arrived - dt.timedelta(seconds=lag)
            made = made.replace(minute=made.minute % 5 * 4)  # makes near and equal times common
            batch.append((b, k, arrived, draw.choice("AAB"), f"{draw.randrange(50):02}", Decimal(draw.randrange(9000, 11000)) / 100,
                          draw.choice([1, 2, 2, None]), draw.choice(["buy", "sell", "hold"]), made.date(), made.strftime("%H:%M:%S")))
        out.append(batch)
    return out


def _in_time(rows):
    for r in rows:
        made = dt.datetime.combine(r[8], dt.time.fromisoformat(r[9]), dt.timezone.utc)
        if made <= r[2] <= made + dt.timedelta(days=1):
            yield made, r


def _stream(spark, folder):
    return spark.readStream.schema(deliveries.DELIVERY).option("maxFilesPerTrigger", 1).parquet(folder)


def test_bursts_join_across_batches_and_leave_the_state(spark, tmp_path):
    batches, folders = _trades(1), (f"{tmp_path}/bursts", f"{tmp_path}/check")
    for part in (batches[:3], batches[3:]):
        _write(spark, part, deliveries.DELIVERY, f"{tmp_path}/trades")
        bursts.start_trading_bursts(_stream(spark, f"{tmp_path}/trades"), *folders, available_now=True).awaitTermination()
    want = []
    for stock in "AB":
        last = None
        for made, r in sorted((x for x in _in_time(sum(batches, [])) if x[1][3] == stock), key=lambda x: x[0]):
            if last is None or made - last >= dt.timedelta(minutes=10):
                want.append([stock, made, made, 0, 0])
            want[-1][2:] = [made, want[-1][3] + 1, want[-1][4] + (r[6] or 0)]
            last = made
    read = bursts.read_bursts(spark, *folders).select("stock", F.unix_seconds("burst_start"), F.unix_seconds("burst_end"), "trades", "volume")
    assert sorted(map(tuple, read.collect())) == sorted((s, int(a.timestamp()), int(b.timestamp()), n, v) for s, a, b, n, v in want)
    assert 0 < spark.read.parquet(folders[0]).count() < len(want)  # some are final, some still open


def test_a_pause_of_exactly_the_limit_starts_a_new_burst(spark, tmp_path):
    times = ["10:00:00", "10:09:59", "10:19:59", "10:29:58"]
    rows = [(0, k, START + dt.timedelta(hours=11), "A", str(k), Decimal(1), 1, "buy", START.date(), t) for k, t in enumerate(times)]
    _write(spark, [rows], deliveries.DELIVERY, f"{tmp_path}/trades")
    folders = f"{tmp_path}/bursts", f"{tmp_path}/check"
    bursts.start_trading_bursts(_stream(spark, f"{tmp_path}/trades"), *folders, available_now=True).awaitTermination()
    assert sorted(r.trades for r in bursts.read_bursts(spark, *folders).collect()) == [2, 2]


def test_wash_trades_match_across_batches_and_a_restart(spark, tmp_path):
    batches = _trades(2)
    for part in (batches[:3], batches[3:]):
        _write(spark, part, deliveries.DELIVERY, f"{tmp_path}/trades")
        trades = _stream(spark, f"{tmp_path}/trades")
        bursts.start_wash_trades(trades, trades, f"{tmp_path}/pairs", f"{tmp_path}/check", available_now=True).awaitTermination()
    rows = [(made, r) for made, r in _in_time(sum(batches, [])) if r[6]]
    want = {(*b[:2], *s[:2]) for t, b in rows for u, s in rows
            if b[7] == "buy" and s[7] == "sell" and b[3] == s[3] and b[6] == s[6] and b[4] != s[4]
            and abs(t - u) <= dt.timedelta(minutes=5) and abs(b[5] - s[5]) * 20 <= b[5]}
    got = [tuple(r)[:4] for r in spark.read.parquet(f"{tmp_path}/pairs").collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert any(pair[0] != pair[2] for pair in want)
