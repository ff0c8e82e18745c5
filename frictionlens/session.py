"""Spark session settings the library relies on."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job expects: UTC session time, adaptive execution with skew
# handling, and partition sizes that keep a task's input bounded.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[8]", app: str = "frictionlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the session names: the option, or one set on the context in this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for written tables and stream checkpoints.

    The cluster names it in ``spark.checkpoint.dir``; the library never picks a
    machine-local temporary folder on its own.  When the option is unset the
    session's warehouse folder (``spark.sql.warehouse.dir``, where the session
    keeps its managed tables) holds a ``frictionlens-checkpoints`` folder
    instead, set as the context's checkpoint folder so later jobs agree.
    """
    root = _configured_checkpoint_dir(spark)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = ensure_checkpoint_dir(spark, f"{warehouse.rstrip('/')}/frictionlens-checkpoints")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` on the context only when none is named.

    ``spark.checkpoint.dir`` is a core option that cannot change in a running
    session, so the fallback goes through ``SparkContext.setCheckpointDir``.
    """
    root = _configured_checkpoint_dir(spark)
    if not root:
        if "://" not in fallback or fallback.startswith("file:"):
            os.makedirs(fallback.removeprefix("file:"), exist_ok=True)
        spark.sparkContext.setCheckpointDir(fallback)
        root = spark.sparkContext.getCheckpointDir() or fallback
    return root.rstrip("/")
