"""Run reference SQL in DuckDB over a data folder and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("trade_messages", "stored_trades", "offset_log", "symbols")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` run over the tables of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, int)) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return out


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def compare(spark_df, sql: str, data_dir: str, rel: float = 1e-9, ordered: bool = False) -> list[str]:
    """Differences between ``spark_df`` and ``sql`` as multisets of rows (empty if equal).

    Columns are matched by name; numbers compare as floats with relative tolerance
    ``rel``.  With ``ordered`` the row order must match too.
    """
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    names, rows = duckdb_rows(sql, data_dir)
    if sorted(names) != sorted(cols):
        return [f"columns differ: spark {cols} reference {names}"]
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in rows]
    if len(got) != len(want):
        return [f"row counts differ: spark {len(got)} reference {len(want)}"]
    if not ordered:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    problems = []
    for g, w in zip(got, want):
        if not all(_same(a, b, rel) for a, b in zip(g, w)):
            problems.append(f"spark {g}\n  reference {w}")
            if len(problems) >= 5:
                break
    return problems
