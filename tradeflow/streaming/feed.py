"""A live feed of made-up trades, published at a steady rate where the stream jobs can read it.

The feed is a stream source that counts how many trades are due by now.  Spark logs how far it has come, so
a feed that was stopped goes on where it left off, without gaps or repeats.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from tradeflow.functions.codec import encode_trade_bytes
from tradeflow.functions.synthetic import generate_trades

#: Numbers of trades that one task makes.
TASK = 1_000_000


class _Span(InputPartition):
    def __init__(self, first: int, end: int):
        self.first, self.end = first, end


class _DueReader(DataSourceStreamReader):
    def __init__(self, start: int, rate: Fraction, trades: int | None):
        self._start, self._rate, self._trades = start, rate, trades

    def initialOffset(self) -> dict:
        return {"seq": 0}

    def latestOffset(self) -> dict:
        passed = Fraction(time.time_ns(), 10**9) - self._start
        due = int(passed * self._rate) + 1 if passed >= 0 else 0
        return {"seq": due if self._trades is None else min(due, self._trades)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [_Span(k, min(k + TASK, end["seq"])) for k in range(start["seq"], end["seq"], TASK)]

    def read(self, partition: _Span) -> Iterator[pa.RecordBatch]:
        for k in range(partition.first, partition.end, 10_000):
            yield pa.RecordBatch.from_pydict({"seq": pa.array(range(k, min(k + 10_000, partition.end)), pa.int64())})


class DueTrades(DataSource):
    """The numbers of all trades due by now.

    Options: ``start`` (seconds since 1970), ``rate`` (trades a second) and ``trades`` (none for a feed without end).
    """

    @classmethod
    def name(cls) -> str:
        return "due_trades"

    def schema(self) -> str:
        return "seq long"

    def streamReader(self, schema) -> DataSourceStreamReader:
        trades = self.options.get("trades")
        return _DueReader(int(self.options["start"]), Fraction(self.options["rate"]), int(trades) if trades else None)


def trade_feed(symbols: DataFrame, seed: int, start: dt.datetime, rate: float | str = 1, trades: int | None = None,
               topic: str = "trades") -> DataFrame:
    """A stream of topic records, one per trade; trade ``seq`` has offset ``seq`` and arises ``seq / rate`` seconds after ``start``."""
    spark, exact = symbols.sparkSession, Fraction(str(rate))
    if exact <= 0:
        raise ValueError("the rate must be above 0")
    spark.dataSource.register(DueTrades)
    since = int(start.timestamp())
    source = spark.readStream.format("due_trades").option("start", str(since)).option("rate", str(exact))
    due = (source if trades is None else source.option("trades", str(trades))).load()
    second = F.expr(f"{since} + seq * {exact.denominator} div {exact.numerator}")
    part = F.pmod(second, F.lit(86400))
    clock = [F.floor(part / 3600), F.floor(F.pmod(part, F.lit(3600)) / 60), F.pmod(part, F.lit(60))]
    made = generate_trades(due, symbols, seed).withColumns({
        "trade_date": F.date_from_unix_date(F.floor(second / 86400).cast("int")),
        "trade_time": F.format_string("%02d:%02d:%02d", *[c.cast("int") for c in clock])})
    return made.select(F.lit(0).alias("msg_partition"), F.col("seq").alias("msg_offset"), F.lit(topic).alias("topic"),
                       F.lit(None).cast("binary").alias("msg_key"), encode_trade_bytes().alias("msg_value"),
                       F.timestamp_seconds(second).alias("broker_ts"))


def start_feed(feed: DataFrame, folder: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Publish ``feed`` to ``folder``; with ``available_now`` only what is due at the start."""
    writer = (feed.writeStream.format("parquet").outputMode("append")
              .option("path", folder).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()
