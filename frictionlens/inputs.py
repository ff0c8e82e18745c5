"""Named access to the raw input tables of one folder.

Every table is one Parquet data set ``<folder>/<name>.parquet``.  Reads are lazy:
Catalyst prunes columns and pushes filters into the scan, so a plan that needs
two columns of ``inbox_mail`` never reads the message bodies.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "inbox_mail", "call_transcripts", "scorer_replies", "grouper_replies",
    "lexicon_terms", "category_config", "source_registry", "inbox_consent",
    "cursor_snapshot", "alert_snapshot", "theme_history", "source_exports",
)


class Inputs:
    """Lazy DataFrames over the raw tables in ``folder``.

    All times are UTC, and days and weeks are UTC days and weeks, so the
    session time zone is set to UTC when it is anything else.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        if spark.conf.get("spark.sql.session.timeZone") not in ("UTC", "Etc/UTC"):
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)

    @cached_property
    def max_scored_at(self):
        """Newest scorer reply time: the default 'now' of a run over this folder."""
        from pyspark.sql import functions as F
        return self.table("scorer_replies").agg(F.max("scored_at")).first()[0]
