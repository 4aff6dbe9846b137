"""Session and workspace helpers.

Jobs that write tables or checkpoints put them under the folder the cluster names in
``spark.checkpoint.dir``; a fresh sub-folder is taken for every run so that nothing a
previous run wrote is ever removed or overwritten.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "tradeflow",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Return a session configured for trade analytics.

    UTC session time, adaptive execution with skew-join splitting and partition
    coalescing, and no web UI.  Extra ``conf`` entries are passed through.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without that
    setting gets a folder of its own (created under the system temporary folder);
    a cluster session without it is an error, because executors cannot share a
    machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by the cluster before running jobs")
        root = tempfile.mkdtemp(prefix="tradeflow-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of ``job`` under the checkpoint root; writers create it."""
    root = checkpoint_root(spark)
    return os.path.join(root, "tradeflow-runs", f"{job}-{uuid.uuid4().hex[:12]}")
