"""Read the stored trade tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``):
``trade_messages`` (raw topic records), ``stored_trades`` (the ledger as stored before
those records), ``offset_log`` (the stream job's checkpoint log) and ``symbols``.
Only the columns a job selects are read, and filters reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

#: Session setting: tasks that topic records are dealt to before they are parsed.
SCAN_PARTITIONS = "spark.tradeflow.scanPartitions"

TABLES = ("trade_messages", "stored_trades", "offset_log", "symbols")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def trade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw topic records.

    Parquet splits only at row-group boundaries, so an export written as a few large row
    groups is parsed by a few tasks.  For such an export, set ``SCAN_PARTITIONS`` to deal its
    records out over that many tasks first; by default they are read as they lie.
    """
    records = read_table(spark, data_dir, "trade_messages")
    partitions = spark.conf.get(SCAN_PARTITIONS, None)
    return records.repartition(int(partitions)) if partitions else records


def stored_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_trades")


def offset_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offset_log")


def symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "symbols")
