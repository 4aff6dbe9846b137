"""Keyed result tables on plain files, Parquet unless told otherwise.

A keyed table keeps one current row per key, like a primary-key table that every
write upserts into.  It is stored as

* ``segments/<token>/``  rows appended by one write, each tagged with its ``batch_id``
                         (one micro-batch, or many batches of a replay at once) and with
                         the ``run`` of the job that wrote it;
* ``bases/<token>/``     a snapshot of resolved rows (initial load or compaction);
* ``pointer/``           one row per snapshot: which base is current and the segments
                         that it includes.

A job that starts anew, without a checkpoint, numbers its batches from 0 again.  It is a new
run, and rows of a later run replace those of an earlier one whatever their batch numbers.

A read takes the current base plus every segment the base does not include and keeps, per
key, the row with the greatest ``order`` tuple.  Writes only ever add files: a retried or
replayed batch adds identical rows, which resolve to the same current row, so writes are
idempotent.  Compaction writes a new base and then adds a pointer row; a reader sees either
the old base with its segments or the new one with the segments written since, and both give
the same rows, so there is no moment with missing or doubled rows.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.operators.ledger import latest_by_key


def _token() -> str:
    """A new folder name that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete folders under ``path``; none if it does not exist."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(location):
        return []
    found = [entry.getPath().getName() for entry in files.listStatus(location) if entry.isDirectory()]
    done = [name for name in found
            if files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS"))]
    return sorted(done)


class KeyedTable:
    """A keyed table at ``path`` resolved by ``key`` and version ``order``.

    ``order`` defaults to the run and batch, so a later batch replaces a key's row whole.
    ``run`` is the run that writes are tagged with.  ``schema`` describes a table that no
    batch has reached yet.  ``format`` and ``options`` say how its rows are stored: in any file format of
    Spark's that keeps column types.
    """

    def __init__(self, path: str, key: Sequence[str], order: Sequence[str] = ("run", "batch_id"),
                 schema: T.StructType | str | None = None, run: int = 0):
        self.path = path
        self.key = tuple(key)
        self.order = tuple(order)
        self.schema = schema
        self.run = run
        self.format = "parquet"
        self.options: dict[str, str] = {}

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.format(self.format).options(**self.options).mode("errorifexists").save(path)

    def _load(self, spark: SparkSession, *paths: str) -> DataFrame:
        return spark.read.format(self.format).options(**self.options).load(list(paths))

    @property
    def segments_path(self) -> str:
        return os.path.join(self.path, "segments")

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the rows of one batch."""
        self.write_batches(df.withColumn("batch_id", F.lit(batch_id)))

    def write_batches(self, df: DataFrame) -> None:
        """Upsert rows of many batches at once; ``df`` carries ``batch_id``."""
        self._save(self._tagged(df, self.run), os.path.join(self.segments_path, _token()))

    @staticmethod
    def _tagged(df: DataFrame, run: int) -> DataFrame:
        if "run" not in df.columns:
            df = df.withColumn("run", F.lit(run))
        return df.withColumns({c: F.col(c).cast("long") for c in ("run", "batch_id")})

    def write_base(self, df: DataFrame, includes: Sequence[str] = ()) -> None:
        """Make ``df`` the current snapshot, in place of the segments in ``includes``."""
        spark = df.sparkSession
        token = _token()
        if "batch_id" not in df.columns:
            df = df.withColumn("batch_id", F.lit(-1))
        self._save(self._tagged(df, -1), os.path.join(self.path, "bases", token))
        pointer = spark.createDataFrame([(token, list(includes))], "base string, includes array<string>")
        pointer.coalesce(1).write.parquet(os.path.join(self.path, "pointer", token))

    def current_base(self, spark: SparkSession) -> tuple[str | None, set[str]]:
        """``(base token, segments it includes)`` of the current snapshot."""
        pointers = _folders(spark, os.path.join(self.path, "pointer"))
        if not pointers:
            return None, set()
        row = spark.read.parquet(os.path.join(self.path, "pointer", pointers[-1])).first()
        return row["base"], set(row["includes"])

    def versions(self, spark: SparkSession, segments: Sequence[str] | None = None) -> DataFrame:
        """Every stored row version that a read resolves (base plus later segments)."""
        token, included = self.current_base(spark)
        if segments is None:
            segments = _folders(spark, self.segments_path)
        paths = [os.path.join(self.segments_path, s) for s in segments if s not in included]
        parts = [self._load(spark, os.path.join(self.path, "bases", token))] if token is not None else []
        if paths:
            parts.append(self._load(spark, *paths))
        if not parts:
            if self.schema is None:
                raise ValueError(f"keyed table {self.path} is empty and has no schema")
            return self._tagged(spark.createDataFrame([], self.schema).withColumn("batch_id", F.lit(-1)), self.run)
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def read(self, spark: SparkSession, columns: Sequence[str] | None = None,
             through: int | None = None) -> DataFrame:
        """The current row of every key, or its row after batch ``through``.

        Compaction keeps only each key's newest version, so batches before it can no longer
        be read back.
        """
        versions = self.versions(spark)
        if through is not None:
            versions = versions.where(F.col("batch_id") <= max(through, -1))
        cols = [c for c in (columns or versions.columns) if c not in self.key]
        if columns is None:
            cols = [c for c in cols if c != "run" and (c != "batch_id" or "batch_id" in self.order)]
        return latest_by_key(versions, self.key, self.order, cols)

    def last_batch(self, spark: SparkSession) -> int:
        """The newest batch of any run that has rows here, or -1."""
        newest = self.versions(spark).agg(F.max("batch_id")).first()[0]
        return -1 if newest is None else newest

    def compact(self, spark: SparkSession) -> None:
        """Replace the stored versions by one current row per key.

        Segments written while compaction runs stay readable after it.
        """
        segments = _folders(spark, self.segments_path)
        versions = self.versions(spark, segments)
        resolved = latest_by_key(versions, self.key, self.order,
                                 [c for c in versions.columns if c not in self.key])
        self.write_base(resolved, includes=segments)
