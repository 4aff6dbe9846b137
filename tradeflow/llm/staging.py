"""Intermediate tables of multi-pass operators.

An operator that reads a result more than once writes it as Parquet under the folder the
cluster shares (``spark.checkpoint.dir``) and reads it back.  That cuts the lineage, keeps
every pass on the same rows and survives lost executors.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.session import run_folder


class Staging:
    """Tables written by one run of one job, each under a name of its own."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self._written = 0

    def keep(self, df: DataFrame, name: str = "part", compression: str = "snappy") -> DataFrame:
        """Write ``df`` and return it as read back from the shared folder."""
        self._written += 1
        path = f"{self.folder}/{self._written:03d}-{name}"
        df.write.parquet(path, compression=compression)
        return self.spark.read.schema(df.schema).parquet(path)

    def keyed(self, df: DataFrame, stored: bool = False) -> DataFrame:
        """``df`` with a ``row_key`` of its own for every row, as ids may be null or repeat.

        Keys ascend in the order of the rows.  The rows are written once to hold their keys, unless
        ``stored`` says that ``df`` has each row of some files once: then the file and the position in
        it tell them apart.  (A frame that comes from no files is written all the same.)
        """
        if stored:
            try:
                placed = df.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
            except AnalysisException:
                placed = None
            if placed is not None:
                order = Window.orderBy(F.length("file"), "file")  # one row per file
                files = self.keep(placed.select("file").distinct().withColumn("number", F.row_number().over(order)), "files")
                return placed.join(files, "file").select(*df.columns, F.expr("shiftleft(cast(number as long), 40) | at").alias("row_key"))
        return self.keep(df.withColumn("row_key", F.monotonically_increasing_id()), "keyed")
