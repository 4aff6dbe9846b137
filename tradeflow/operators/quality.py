"""Stream quality: reject rates, lateness, redeliveries and approximate distinct trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.dates import utc_date


def reject_summary(parsed: DataFrame) -> DataFrame:
    """Rejected records per broker day and reason, with the day's record count and share."""
    per = parsed.groupBy(utc_date(F.col("broker_ts")).alias("broker_date"), "reject_reason").agg(
        F.count(F.lit(1)).alias("rejected"))
    day = Window.partitionBy("broker_date")
    return (per.withColumn("total", F.sum("rejected").over(day))
            .where(F.col("reject_reason").isNotNull())
            .select("broker_date", "reject_reason", "rejected", "total",
                    (F.col("rejected") / F.col("total")).alias("share")))


def late_trades(conformed: DataFrame) -> DataFrame:
    """Valid records and distinct trades per whole-day lag of broker date after trade date."""
    lag = F.datediff(utc_date(F.col("broker_ts")), F.col("trade_date")).cast("int")
    return conformed.groupBy(lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.struct("stock", "trade_id")).alias("trades"))


def distinct_trades_by_date(conformed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact valid records and approximate distinct trades (HyperLogLog++) per trade date."""
    est = F.approx_count_distinct(F.struct("stock", "trade_id"), rsd)
    return (conformed.groupBy("trade_date")
            .agg(F.count(F.lit(1)).alias("records"), est.alias("_est"))
            .select("trade_date", "records", F.least("_est", "records").alias("distinct_trades")))
