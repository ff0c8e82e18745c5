"""Written tables of one deployment, kept under a root folder on shared storage.

Plain Parquet has no upsert, so the store offers two write shapes:

* ``append_new`` - insert-if-absent on a key (left-anti join against the key
  column of what is stored, then append).  Re-running a write adds nothing.
* ``write_run`` / ``latest`` - snapshots in a folder for each ``run_id``: a re-run
  of the same run replaces its own folder, also with no rows, and readers take the
  newest run (optionally before a given one).

Spark's file commit protocol publishes a write only when its job succeeds, so a
run that dies mid-write leaves no partial table behind.
"""

from __future__ import annotations

import uuid
from hashlib import sha256
from urllib.parse import unquote
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from frictionlens.plans import key_index
from frictionlens.session import checkpoint_root

RUN = "run_id"
# Rows up to which the keys of one write are broadcast.
BROADCAST_ROW_LIMIT = 100_000
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
# Read errors that mean a table holds no rows yet.
NOTHING_STORED = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def run_id(micros: int) -> str:
    """Sortable text id of a run time to the microsecond, e.g. 20260629T070000000000."""
    return (EPOCH + timedelta(microseconds=micros)).strftime("%Y%m%dT%H%M%S%f")


def not_stored(df: DataFrame, stored: DataFrame | None, key: str, max_rows: int | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` does not occur in ``stored``.

    With a small known bound ``max_rows`` on ``df`` its keys are broadcast and
    the stored key column is filtered map-side (scanned, never shuffled); the
    few keys found are broadcast back for the anti join.  Without a bound both
    sides are shuffled on the key.
    """
    if stored is None:
        return df
    if max_rows is not None and max_rows <= BROADCAST_ROW_LIMIT:
        seen = stored.select(key).join(F.broadcast(df.select(key)), key, "left_semi")
        return df.join(F.broadcast(seen), key, "left_anti")
    return df.join(stored.select(key), key, "left_anti")


class Store:
    """Tables under ``root`` (a folder on storage every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "store") -> "Store":
        """An empty store in a new folder below the session's ``spark.checkpoint.dir``."""
        return cls(spark, f"{checkpoint_root(spark)}/frictionlens/{name}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = p.getFileSystem(conf)
        return fs.exists(jvm.org.apache.hadoop.fs.Path(self.path(name) + "/_SUCCESS")) or (
            fs.exists(p) and len(fs.listStatus(p)) > 0)

    def complete(self, name: str) -> bool:
        """True once a whole write of ``name`` was committed."""
        marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name) + "/_SUCCESS")
        return marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)

    def read(self, name: str) -> DataFrame | None:
        """The stored table, or None when nothing (or only empty runs) was written."""
        if not self.exists(name):
            return None
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() not in NOTHING_STORED:
                raise
            return None

    def append_new(self, name: str, df: DataFrame, key: str, partition: str | None = None,
                   max_rows: int | None = None) -> None:
        """Append the rows of ``df`` whose ``key`` is not stored yet.

        ``max_rows`` is a known upper bound on the rows of ``df`` (for example
        the count of a persisted poll).  When it is small, the new keys are
        broadcast and the stored key column is filtered map-side, so the large
        stored table is scanned but never shuffled. Larger writes to a table kept by run
        ask the filters of ``key_index``, and read only the runs that may hold a key.
        """
        stored = self.read(name)
        many = max_rows is None or max_rows > BROADCAST_ROW_LIMIT
        if stored is not None and partition == RUN and many:
            new = key_index.not_stored(self, name, df, key)
        else:
            new = not_stored(df, stored, key, max_rows)
        writer = new.write.mode("append")
        if partition:
            writer = writer.partitionBy(partition)
        writer.parquet(self.path(name))

    def write_run(self, name: str, df: DataFrame, run: str | int, by: str = RUN) -> None:
        """Write ``df`` as the snapshot of ``run``, replacing an earlier write of the same run even when ``df`` is empty."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{self.path(name)}/{by}={run}")

    def replace_runs(self, name: str, df: DataFrame) -> None:
        """Put the rows of ``df`` in the place of all stored rows of the runs that it holds."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RUN).parquet(self.path(name))

    def blank(self, name: str) -> None:
        """Overwrite a table that has served its purpose with one row that says so."""
        if self.complete(name):
            self.spark.createDataFrame([(True,)], "served boolean").write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(self.path(name))

    def run_files(self, name: str) -> dict[str, str]:
        """Per run stored for ``name``, a digest of its data files' names, which are new with each write.

        Read from the ``run_id=<id>`` folders (a listing, no data scan), so it costs the same however large the
        table is. Folders without data files (a run that wrote no rows) are skipped.
        """
        jvm = self.spark.sparkContext._jvm
        base = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = base.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(base):
            return {}
        prefix = f"{RUN}="
        out = {}
        for st in fs.listStatus(base):
            folder = st.getPath().getName()
            if st.isDirectory() and folder.startswith(prefix):
                files = sorted(f.getPath().getName() for f in fs.listStatus(st.getPath()) if f.isFile())
                if data := [f for f in files if not f.startswith(("_", "."))]:
                    out[unquote(folder[len(prefix):])] = sha256("/".join(data).encode()).hexdigest()
        return out

    def runs(self, name: str) -> list[str]:
        """Run ids stored for ``name``, oldest first, so the newest snapshot is found without reading data."""
        return sorted(self.run_files(name))

    def latest(self, name: str, before: str | None = None, along: str | None = None) -> DataFrame | None:
        """Newest snapshot of ``name`` (strictly before run ``before`` when given), without ``run_id``.

        With ``along``, only runs that also wrote that table count.
        """
        also = self.runs(along) if along else None
        runs = [r for r in self.runs(name) if (before is None or r < before) and (also is None or r in also)]
        if not runs:
            return None
        return self.read(name).filter(F.col(RUN) == runs[-1]).drop(RUN)

    def run_rows(self, name: str, run: str, like: DataFrame | None = None) -> DataFrame:
        """Rows one run wrote; an empty frame shaped like ``like`` when it wrote none."""
        stored = self.read(name)
        if stored is None:
            if like is None:
                raise FileNotFoundError(self.path(name))
            return self.spark.createDataFrame([], like.schema)
        return stored.filter(F.col(RUN) == run).drop(RUN)
