"""The stored tables that the streaming jobs keep up to date, under one root folder."""

from __future__ import annotations

import os
import traceback
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators import ledger as ledger_ops
from tradeflow.operators import per_batch, records
from tradeflow.operators.ranking import top_k
from tradeflow.schema import ARRIVAL_ORDER, LEDGER_COLUMNS
from tradeflow.sources.store import KeyedTable


SIDE_TOTALS = "trade_type string, price_sum decimal(38,2), priced long, trades long"


class TradeTables:
    """Ledger, quarantine, running side average and the four per-batch tables."""

    def __init__(self, root: str, run: int = 0):
        """``run`` numbers the jobs that were started anew on these tables (see the store)."""
        self.root = root
        self.ledger = KeyedTable(os.path.join(root, "ledger"), ("stock", "trade_id"), ("_source", *ARRIVAL_ORDER))
        self.quarantine = KeyedTable(os.path.join(root, "quarantine"), ("msg_partition", "msg_offset"))
        self.side_average = KeyedTable(os.path.join(root, "side_average"), ("trade_type",),
                                       schema=SIDE_TOTALS)
        self.pivot = KeyedTable(os.path.join(root, "pivot"), ("stock",))
        self.daily = KeyedTable(os.path.join(root, "daily"), ("trade_date", "trade_type"))
        self.ranked = KeyedTable(os.path.join(root, "ranked"), ("trade_type", "rank"))
        self.overall = KeyedTable(os.path.join(root, "overall"), ("trade_type", "trade_date"),
                                  ("run", "batch_id", *ARRIVAL_ORDER))
        for table in (self.ledger, self.quarantine, self.side_average, self.pivot, self.daily, self.ranked,
                      self.overall):
            table.run = run

    def load_ledger(self, stored: DataFrame) -> None:
        """Start the ledger from the stored trades."""
        self.ledger.write_base(ledger_ops.stored_versions(stored))

    def read_ledger(self, spark) -> DataFrame:
        return self.ledger.read(spark, LEDGER_COLUMNS)


# The per-batch tables that ``write_batch_results`` can keep.
BATCH_TABLES = ("quarantine", "ledger", "pivot", "daily", "ranked", "overall")


def print_preview(daily: DataFrame, rows: int) -> None:
    """Print the first ``rows`` rows of every batch of the daily result."""
    shown = top_k(daily, ["batch_id"], ["trade_date", "trade_type"], rows, "_row")
    for r in shown.orderBy("batch_id", "_row").drop("_row").toLocalIterator():
        print(f"batch {r['batch_id']}: {r['trade_date']} {r['trade_type']} {r['avg_price']}")


def write_batch_results(tables: TradeTables, parsed: DataFrame, preview: int = 0,
                        outputs: Sequence[str] = BATCH_TABLES, on_error: str = "fail") -> None:
    """Apply parsed records carrying ``batch_id`` to the per-batch tables in ``outputs``.

    ``parsed`` may hold one batch (inside ``foreachBatch``) or many (a replay); each
    table gets one write whose rows are tagged with their batch, so a retried batch
    changes nothing.  ``preview`` rows of each batch's daily result are printed before it
    is written.  With ``on_error="continue"`` a failed write is reported and the other
    tables are still written; by default it ends the call.
    """
    conformed = records.conform(records.valid_records(parsed),
                                keep=("batch_id", "msg_partition", "msg_offset", "broker_ts"))

    def quarantine() -> None:
        tables.quarantine.write_batches(records.rejected_records(parsed).select(
            "batch_id", "msg_partition", "msg_offset", "broker_ts", "msg_value", "reject_reason"))

    def ledger() -> None:
        tables.ledger.write_batches(ledger_ops.record_versions(conformed, extra=("batch_id",)))

    def pivot() -> None:
        tables.pivot.write_batches(per_batch.pivot_by_stock(conformed))

    def daily() -> None:
        result = per_batch.daily_average(conformed)
        if preview:
            print_preview(result, preview)
        tables.daily.write_batches(result)

    def ranked() -> None:
        tables.ranked.write_batches(per_batch.ranked_by_price(conformed).select(
            "batch_id", "trade_type", "rank", "stock", "trade_id",
            F.col("price").cast("double").alias("price"), "quantity", "trade_date", "trade_time"))

    def overall() -> None:
        rows = per_batch.with_batch_average(conformed).select(
            "batch_id", "trade_type", "trade_date", "stock", "trade_id",
            F.col("price").cast("double").alias("price"), "quantity", "trade_time",
            "avg_price_overall", *ARRIVAL_ORDER)
        # A batch's trades of one side and date replace each other, so only the last of them is stored.
        tables.overall.write_batches(ledger_ops.latest_by_key(rows, ["batch_id", *tables.overall.key], ARRIVAL_ORDER))

    writers = {"quarantine": quarantine, "ledger": ledger, "pivot": pivot, "daily": daily,
               "ranked": ranked, "overall": overall}
    for name in BATCH_TABLES:
        if name in outputs:
            attempt(writers[name], on_error)


def release_quarantined(tables: TradeTables, spark: SparkSession) -> None:
    """Validate quarantined records again, now taking numbers sent as text, and upsert those that pass.

    They keep their arrival order, so they never replace a record that came later.
    """
    again = records.parse_records(tables.quarantine.read(spark), keep=("batch_id",), numbers_in_text=True)
    released = records.conform(records.valid_records(again), keep=("batch_id", *ARRIVAL_ORDER))
    tables.ledger.write_batches(ledger_ops.record_versions(released, extra=("batch_id",)))


def attempt(write: Callable[[], None], on_error: str) -> None:
    """Run one table's write; with ``on_error="continue"`` report a failure and go on."""
    try:
        write()
    except Exception:
        if on_error != "continue":
            raise
        traceback.print_exc()


def add_side_totals(tables: TradeTables, parsed: DataFrame, batch_id: int) -> None:
    """Add a batch's per-side totals to those after the run's earlier batches; rewrite all sides.

    Earlier totals are those below ``batch_id``, so a retried batch computes the same rows
    again instead of counting itself twice.
    """
    table, cols = tables.side_average, ["price_sum", "priced", "trades"]
    now = records.valid_records(parsed).groupBy("trade_type").agg(
        F.sum("price").alias("price_sum"), F.count("price").alias("priced"), F.count(F.lit(1)).alias("trades"))
    earlier = table.versions(parsed.sparkSession).where((F.col("run") == table.run) & (F.col("batch_id") < batch_id))
    before = ledger_ops.latest_by_key(earlier, ["trade_type"], ["batch_id"], cols)
    merged = before.unionByName(now).groupBy("trade_type").agg(*[F.sum(c).alias(c) for c in cols])
    table.write_batch(merged.withColumn("price_sum", F.col("price_sum").cast("decimal(38,2)")), batch_id)
