"""Every trade of the stream once: redelivered copies are dropped with bounded memory.

Seen trades are remembered by fingerprint in a fixed number of buckets, each one value in Spark's
state store.  A micro-batch updates a bucket as a whole with array operations, so the cost per
trade stays small, and drops the trades whose time to be repeated is over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tradeflow.schema import LEDGER, LEDGER_COLUMNS, RAW_RECORD
from tradeflow.streaming.jobs import valid_trades

#: How long after a delivery a copy of it is dropped.
SPAN_HOURS = 72
#: How far the records of a micro-batch may lie behind those of earlier ones.
DISORDER = "1 hour"
#: Buckets of remembered trades.  A checkpoint keeps to the number that it was begun with.
BUCKETS = 256

DELIVERY = T.StructType([*[RAW_RECORD[c] for c in ("msg_partition", "msg_offset", "broker_ts")], *LEDGER.fields])
_SEEN = np.dtype([("a", "<i8"), ("b", "<i8"), ("at", "<i8")])


def split_copies(trades: pd.DataFrame, seen: np.ndarray, span: int) -> tuple[pd.Series, np.ndarray]:
    """Which of ``trades`` are no copies, and the newest delivery of every trade known by now.

    ``trades`` has fingerprints ``_a``, ``_b`` and the arrival order; ``seen`` holds fingerprints with
    their last time.  A copy is dropped if the delivery before it, itself dropped or not, is at most
    ``span`` microseconds older.
    """
    now = pd.DataFrame({"a": trades["_a"], "b": trades["_b"], "at": trades["broker_ts"].astype("datetime64[us]").astype("int64"),
                        "p": trades["msg_partition"], "o": trades["msg_offset"]})
    before = pd.DataFrame({c: seen[c] for c in ("a", "b", "at")}).assign(p=-1, o=-1)
    both = pd.concat([before, now.reset_index(drop=True)], keys=["seen", "new"]).sort_values(["a", "b", "at", "p", "o"])
    gap = both["at"] - both.groupby(["a", "b"])["at"].shift()
    last = both.groupby(["a", "b"], as_index=False)["at"].max()
    first = (~(gap <= span)).loc["new"].sort_index() if len(now) else pd.Series([], dtype=bool)
    known = np.zeros(len(last), dtype=_SEEN)
    for name in _SEEN.names:
        known[name] = last[name]
    return first, known


def first_deliveries(stream: DataFrame, span_hours: int = SPAN_HOURS, buckets: int = BUCKETS) -> DataFrame:
    """The valid trades of a raw record ``stream`` without copies of trades delivered shortly before.

    Copies are equal in all seven trade fields, null equal to null.  Micro-batches must follow each
    other in arrival order, but for ``DISORDER``.
    """
    span, columns = span_hours * 3_600_000_000, DELIVERY.names

    def run(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        trades = pd.concat(list(parts), ignore_index=True)
        seen = np.frombuffer(state.get[0], _SEEN) if state.exists else np.zeros(0, _SEEN)
        first, known = split_copies(trades, seen, span)
        known = known[known["at"] >= state.getCurrentWatermarkMs() * 1000 - span]
        state.update((known.tobytes(),))
        yield trades.loc[first.to_numpy(), columns]

    fields = [F.col(c).cast("string") for c in LEDGER_COLUMNS]
    text = F.to_json(F.array(*fields))  # tells null from empty text
    trades = (valid_trades(stream).withWatermark("broker_ts", DISORDER)
              .select(*columns, F.xxhash64(text).alias("_a"), F.xxhash64(F.lit("second"), text).alias("_b"))
              .withColumn("_bucket", F.pmod("_a", F.lit(buckets))))
    return (trades.groupBy("_bucket")
            .applyInPandasWithState(run, DELIVERY, "seen binary", "append", GroupStateTimeout.NoTimeout))


def start_first_deliveries(stream: DataFrame, folder: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep ``folder``, a Parquet table that other streams can read, filled with first deliveries."""
    writer = (first_deliveries(stream).writeStream.format("parquet").outputMode("append")
              .option("path", folder).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
