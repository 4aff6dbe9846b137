"""The whole trade job as one command.

    spark-submit tradeflow/submit.py TOPIC --servers HOST:PORT --tables FOLDER

It keeps six stored tables up to date from the topic, prints the raw records of every micro-batch, and
runs until it is stopped.  If any part fails, the command ends with that error; submitted again, it goes
on from its checkpoint.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.sources.topic import export_stream, kafka_stream
from tradeflow.streaming.jobs import start_pipeline
from tradeflow.streaming.tables import TradeTables

#: The stored tables by the names that users know, and what the job calls them.
TABLES = {"stocks": "ledger", "grouped_stocks": "side_average", "pivoted_stocks": "pivot", "ranked_stocks": "ranked",
          "analytics_stocks": "overall", "rollup_stocks": "daily"}


def arguments(given: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("topic")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="brokers of the topic")
    source.add_argument("--export", help="read the records from this folder instead")
    parser.add_argument("--tables", required=True, help="shared folder for the tables and the checkpoint")
    parser.add_argument("--format", action="append", default=[], metavar="TABLE=FORMAT",
                        help="store a table in another format that keeps column types, such as orc")
    parser.add_argument("--option", action="append", default=[], metavar="TABLE.NAME=VALUE", help="an option of a table's format")
    parser.add_argument("--shown", type=int, default=20, help="raw records to print per micro-batch")
    parser.add_argument("--until-read", action="store_true", help="end once all present records are read")
    return parser.parse_args(given)


def chosen_tables(root: str, formats: Sequence[str] = (), options: Sequence[str] = ()) -> TradeTables:
    """The stored tables under ``root``, in the formats and with the options given as on the command line."""
    tables = TradeTables(root)
    for setting in formats:
        name, kind = setting.split("=", 1)
        getattr(tables, TABLES[name]).format = kind
    for setting in options:
        place, value = setting.split("=", 1)
        name, option = place.split(".", 1)
        getattr(tables, TABLES[name]).options[option] = value
    return tables


def table_rows(spark: SparkSession, tables: TradeTables) -> DataFrame:
    """How many rows a reader of each table sees."""
    counts = [getattr(tables, own).read(spark).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, own in TABLES.items()]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def run(spark: SparkSession, args: argparse.Namespace) -> TradeTables:
    """Keep the tables until the job is stopped; raise the error of a part that fails."""
    tables = chosen_tables(args.tables, args.format, args.option)
    records = export_stream(spark, args.export) if args.export else kafka_stream(spark, args.servers, args.topic)
    query = start_pipeline(records.where(F.col("topic") == args.topic), tables, os.path.join(args.tables, "_checkpoint"),
                           available_now=args.until_read, side_average=True, tap_rows=args.shown)
    query.awaitTermination()
    return tables


if __name__ == "__main__":
    run(SparkSession.builder.appName("trades").getOrCreate(), arguments())
