"""tradeflow: stock-trade stream analytics on Apache Spark.

Raw trade records (one JSON object per topic record) are validated and parsed with
built-in Spark expressions, upserted into a keyed ledger, and summarised by grouped
averages, pivots, rollups, cubes, rankings and report datasets.  Every operator is a
``DataFrame -> DataFrame`` function, so the same code runs on a static table, inside a
``foreachBatch`` callback of a Structured Streaming query, or over a whole topic replay.

Layout:

* ``functions``  column expressions (record validation, exact means, codecs, dates,
  synthetic values)
* ``operators``  DataFrame operators (records, ledger, batches, aggregates, ranking,
  reports, quality)
* ``sources``    table readers, the topic reader, the keyed Parquet store and publishing
* ``streaming``  the streaming jobs (ingest, running aggregates, per-batch tables,
  fan-out, resume and replay)
* ``plans``      ready-made jobs of signature ``(spark, data_dir) -> DataFrame``
"""

__version__ = "0.1.0"
