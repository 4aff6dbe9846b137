"""Price bars kept live from a stream of trades, final an hour after they end.

Only unfinished bars are held in the state store, in a fixed number of buckets that are updated with
array operations.  Every micro-batch stores the bars it changed, and a bar leaves the state with its
final row once no trade can be in time for it.  Whether a trade is late depends on its own arrival
alone; late trades are counted next to the bar and change nothing else.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Seconds per bar, and after its end until it is final.
BAR, GRACE = 900, 3600
#: How far the trades of a micro-batch may lie behind those of earlier ones.
DISORDER = "1 hour"
#: Buckets of unfinished bars.  A checkpoint keeps to the number that it was begun with.
BUCKETS = 64
#: Trades of a bucket that are held at once; a micro-batch may bring many more.
BLOCK = 100_000

# Prices in cents.
STORED = ("stock string, bar long, trades long, volume long, open long, high long, low long, close long, late long, "
          "final boolean")
_BAR = ["stock", "bar"]
_COLUMNS = [f.split()[0] for f in STORED.split(", ")]
# A trade's place in its bar: its second, then its arrival.
_ORDER = ["second", "arrived", "msg_partition", "msg_offset"]
_OPENED, _CLOSED = [f"{c}_opened" for c in _ORDER], [f"{c}_closed" for c in _ORDER]


def second_of(day: Column, time: Column) -> Column:
    """Seconds since 1970 of a date and a ``HH:mm:ss`` text, both UTC."""
    part = F.split(time, ":")
    return (F.unix_date(day).cast("long") * 86400 + part[0].cast("long") * 3600 + part[1].cast("long") * 60 + part[2].cast("long"))


def merge(parts: pd.DataFrame) -> pd.DataFrame:
    """One row per bar from ``parts`` of bars, each with the places of its first and last trade."""
    bars = parts.groupby(_BAR).agg({"trades": "sum", "volume": "sum", "high": "max", "low": "min"})
    opened = parts.sort_values(_OPENED).drop_duplicates(_BAR).set_index(_BAR)[["open", *_OPENED]]
    closed = parts.sort_values(_CLOSED).drop_duplicates(_BAR, keep="last").set_index(_BAR)[["close", *_CLOSED]]
    return bars.join(opened).join(closed).reset_index()


def _as_parts(trades: pd.DataFrame) -> pd.DataFrame:
    """Each trade as a bar of its own."""
    cents = {name: trades["cents"] for name in ("open", "high", "low", "close")}
    places = {f"{c}_{end}": trades[c] for c in _ORDER for end in ("opened", "closed")}
    return trades[_BAR].assign(trades=1, volume=trades["quantity"].fillna(0).astype("int64"), **cents, **places)


def in_blocks(parts: Iterable[pd.DataFrame], rows: int = BLOCK) -> Iterator[pd.DataFrame]:
    """``parts`` joined into frames of about ``rows`` rows."""
    block, size = [], 0
    for part in parts:
        block.append(part)
        size += len(part)
        if size >= rows:
            yield pd.concat(block, ignore_index=True)
            block, size = [], 0
    if block:
        yield pd.concat(block, ignore_index=True)


def add_block(pieces: list[pd.DataFrame], trades: pd.DataFrame) -> list[pd.DataFrame]:
    """``pieces`` of bars with those of ``trades``, merged whenever the later pieces outgrow the first."""
    pieces = [*pieces, merge(_as_parts(trades))]
    return [merge(pd.concat(pieces))] if sum(map(len, pieces[1:])) > len(pieces[0]) else pieces


def price_bars(trades: DataFrame, bar: int = BAR, grace: int = GRACE, buckets: int = BUCKETS) -> DataFrame:
    """Changes of the bars of a stream of conformed ``trades``, as ``STORED`` rows for ``read_bars``."""

    def run(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else None
        if not state.hasTimedOut:
            pieces = []
            for rows in in_blocks(parts):
                late = rows[rows["late"]].groupby(_BAR, as_index=False).agg(late=("late", "sum"))
                yield late.assign(final=False).reindex(columns=_COLUMNS)
                if not rows["late"].all():
                    pieces = add_block(pieces, rows[~rows["late"]])
            if pieces:
                new = merge(pd.concat(pieces))
                held = new if held is None else merge(pd.concat([held, new]))
                changed = held.merge(new[_BAR], on=_BAR)
                yield changed.assign(late=0, final=False)[_COLUMNS]
        if held is None:
            return
        over = (held["bar"] + bar + grace) * 1000 < state.getCurrentWatermarkMs()
        yield held[over].assign(late=0, final=True)[_COLUMNS]
        held = held[~over]
        if held.empty:
            if state.exists:
                state.remove()
            return
        table = pa.Table.from_pandas(held, preserve_index=False)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        state.update((sink.getvalue().to_pybytes(),))
        state.setTimeoutTimestamp(max(int(held["bar"].min() + bar + grace) * 1000, state.getCurrentWatermarkMs()) + 1)

    second = second_of(F.col("trade_date"), F.col("trade_time"))
    start = (F.floor(second / bar) * bar).cast("long")
    arrived = F.unix_micros("broker_ts")
    timed = (trades.where("price is not null and trade_time is not null").withWatermark("broker_ts", DISORDER)
             .select("broker_ts", "stock", start.alias("bar"), second.alias("second"), arrived.alias("arrived"), "msg_partition",
                     "msg_offset", (F.col("price") * 100).cast("long").alias("cents"), "quantity",
                     (arrived > (start + bar + grace) * 1_000_000).alias("late"))
             .withColumn("bucket", F.pmod(F.xxhash64("stock", "bar"), F.lit(buckets))))
    return timed.groupBy("bucket").applyInPandasWithState(run, STORED, "bars binary", "append", GroupStateTimeout.EventTimeTimeout)


def start_price_bars(trades: DataFrame, folder: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the bars of a stream of conformed ``trades`` in ``folder``."""
    writer = (price_bars(trades).writeStream.format("parquet").outputMode("append")
              .option("path", folder).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_bars(stored: DataFrame) -> DataFrame:
    """The newest state of every bar: the row with most trades; late trades add up."""
    price = {f"{name}_price": (F.col(f"newest.{name}").cast("decimal(12,0)") / 100).cast("decimal(10,2)")
             for name in ("open", "high", "low", "close")}
    newest = F.max_by(F.struct("trades", "volume", "open", "high", "low", "close"), "trades").alias("newest")
    return (stored.groupBy("stock", "bar").agg(newest, F.sum("late").alias("late"))
            .select("stock", F.timestamp_seconds("bar").alias("bar_start"),
                    *[F.coalesce(f"newest.{c}", F.lit(0)).cast("long").alias(c) for c in ("trades", "volume")],
                    *[c.alias(name) for name, c in price.items()], "late"))
