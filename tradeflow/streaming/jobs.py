"""Streaming jobs: ingest, per-batch tables, running aggregates and the raw tap.

``start_pipeline`` runs one ``foreachBatch`` query that parses each micro-batch once,
persists it, and feeds the ledger, the quarantine and the four per-batch tables; the
running aggregates are stateful streaming aggregations kept in Spark's state store.
Every query needs a checkpoint folder, so a restart resumes after the last committed
batch and re-runs an unfinished one with the same offsets; table writes are keyed and
idempotent, so a re-run batch leaves the tables as one uninterrupted run would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow.functions.dates import date_text
from tradeflow.operators import records
from tradeflow.operators.aggregates import pivot_columns
from tradeflow.functions.means import mean_of
from tradeflow.schema import SIDES
from tradeflow.sources.store import KeyedTable
from tradeflow.streaming.tables import (BATCH_TABLES, TradeTables, add_side_totals, attempt,
                                        write_batch_results)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


class BatchWriter:
    """``foreachBatch`` callback applying each micro-batch to the stored tables.

    ``outputs`` selects ``"ledger"`` (ledger and quarantine only) or ``"all"`` tables.
    With ``side_average`` the running mean price per side is kept too, and with
    ``tap_rows`` each batch's decoded records are printed first, so one query reading
    the topic once feeds every output.  ``on_error="continue"`` prints a table's
    failed write and still writes the other tables, losing that batch's rows of the one; the default ``"fail"`` stops the query so
    a restart redoes the batch.
    """

    def __init__(self, tables: TradeTables, outputs: str = "all", preview: int = 0,
                 on_error: str = "fail", side_average: bool = False, tap_rows: int = 0):
        self.tables = tables
        self.outputs = outputs
        self.preview = preview
        self.on_error = on_error
        self.side_average = side_average
        self.tap_rows = tap_rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.tap_rows:
            records.decode_payload(batch).show(self.tap_rows, truncate=False)
        parsed = records.parse_for_tables(batch.withColumn("batch_id", F.lit(batch_id).cast("long")),
                                          keep=("batch_id",)).persist()
        try:
            outputs = ("quarantine", "ledger") if self.outputs == "ledger" else BATCH_TABLES
            write_batch_results(self.tables, parsed, self.preview, outputs, self.on_error)
            if self.side_average:
                attempt(lambda: add_side_totals(self.tables, parsed, batch_id), self.on_error)
        finally:
            parsed.unpersist()


def start_pipeline(stream: DataFrame, tables: TradeTables, checkpoint: str, outputs: str = "all",
                   preview: int = 0, on_error: str = "fail", available_now: bool = False,
                   side_average: bool = False, tap_rows: int = 0) -> StreamingQuery:
    """Start the ``foreachBatch`` query that keeps the stored tables of ``tables``."""
    writer = stream.writeStream.foreachBatch(
        BatchWriter(tables, outputs, preview, on_error, side_average, tap_rows))
    return _start(writer, checkpoint, available_now)


def valid_trades(stream: DataFrame) -> DataFrame:
    """Valid records of a raw record stream, conformed."""
    return records.conform(records.valid_records(records.parse_records(stream)))


class StateWriter:
    """``foreachBatch`` callback upserting an aggregation's changed rows into a table."""

    def __init__(self, table: KeyedTable):
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write_batch(batch, batch_id)


def start_running_totals(stream: DataFrame, keys: Sequence[str], table: KeyedTable, checkpoint: str,
                         pivot: bool = False, complete: bool = False,
                         available_now: bool = False) -> StreamingQuery:
    """Keep exact running price sums and counts per ``keys`` over the whole stream.

    The state store holds one row per key; each trigger upserts the changed rows
    (every row with ``complete=True``).  With ``pivot`` the sums are split by side.
    """
    trades = valid_trades(stream)
    if "trade_date" in keys:
        trades = trades.withColumn("trade_date", date_text(F.col("trade_date")))
    if pivot:
        aggs = []
        for side in SIDES:
            priced = F.when(F.col("trade_type") == F.lit(side), F.col("price"))
            aggs += [F.sum(priced).alias(f"sum_{side}"), F.count(priced).alias(f"n_{side}")]
    else:
        aggs = [F.sum("price").alias("price_sum"), F.count("price").alias("priced")]
    totals = trades.groupBy(*keys).agg(*aggs, F.count(F.lit(1)).alias("trades"))
    writer = (totals.writeStream.outputMode("complete" if complete else "update")
              .foreachBatch(StateWriter(table)))
    return _start(writer, checkpoint, available_now)


def running_means(table: KeyedTable, spark, keys: Sequence[str], pivot: bool = False) -> DataFrame:
    """Read a running-totals table as means."""
    t = table.read(spark)
    if pivot:
        return t.select(*keys, *[mean_of(F.col(f"sum_{s}"), F.col(f"n_{s}")).alias(f"avg_price_{s}")
                                 for s in SIDES])
    return t.select(*keys, "trades", mean_of(F.col("price_sum"), F.col("priced")).alias("avg_price"))


class TapWriter:
    """``foreachBatch`` callback printing the first ``rows`` decoded records of each micro-batch, untruncated.

    With a ``table`` all of them are stored there first, so only the printed rows reach the driver.
    """

    def __init__(self, rows: int = 20, table: KeyedTable | None = None):
        self.rows = rows
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        decoded = records.decode_payload(batch)
        if self.table is not None:
            self.table.write_batch(decoded, batch_id)
        print(f"Batch: {batch_id}")
        decoded.show(self.rows, truncate=False)


def start_tap(stream: DataFrame, rows: int = 20, checkpoint: str | None = None,
              available_now: bool = False, table: KeyedTable | None = None) -> StreamingQuery:
    """Print every micro-batch's decoded records to the console, untruncated, and keep them all in ``table``."""
    writer = stream.writeStream.foreachBatch(TapWriter(rows, table))
    if checkpoint is None:
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()
    return _start(writer, checkpoint, available_now)


__all__ = ["BatchWriter", "start_pipeline", "start_running_totals", "running_means", "start_tap",
           "valid_trades", "pivot_columns"]
