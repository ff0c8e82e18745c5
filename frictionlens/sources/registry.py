"""Source registry, poll cursors and incremental polls.

A run polls every *enabled* source of ``source_registry`` in ``source_ord``
order.  Each source keeps a cursor: the newest record time already taken.  A
poll takes accepted rows strictly newer than the cursor; refused rows never
move it.  The cursor is read once as a literal, so the comparison reaches the scan
and a poll reads the text of new rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frictionlens.functions.text import epoch
from frictionlens.sources import calls, mail
from frictionlens.sources.joins import written

RECORD_COLUMNS = ["record_id", "source_type", "source_adapter", "source_ref", "channel", "author_role",
                  "occurred_at", "consent_basis", "metadata"]


def active_sources(registry: DataFrame) -> DataFrame:
    enabled = F.coalesce(F.col("enabled"), F.lit(False))
    return registry.select("source_ord", "source_name", "source_type", enabled.alias("enabled"),
                           enabled.alias("polled"))


def cursor_table(registry: DataFrame, cursors: DataFrame) -> DataFrame:
    """Cursor of every registered source; the epoch where none is stored."""
    c = cursors.select("source_name", F.col("watermark").alias("_wm"), F.lit(True).alias("_stored"))
    return (registry.select("source_name").join(c, "source_name", "left")
            .select("source_name", F.coalesce("_wm", epoch()).alias("watermark"),
                    F.coalesce("_stored", F.lit(False)).alias("stored")))


def cursor_micros(cursors: DataFrame, source: str) -> int:
    """Stored cursor of ``source`` in microseconds since the epoch (0 when absent)."""
    row = (cursors.filter(F.col("source_name") == source)
           .agg(F.max(F.unix_micros("watermark")).alias("m")).first())
    return int(row["m"]) if row and row["m"] is not None else 0


def micros_literal(value: int):
    return F.timestamp_micros(F.lit(value).cast("bigint"))


def newer_firsts(accepted: DataFrame, key: str, time: str, since_micros: int, first_arrivals) -> DataFrame:
    """The rows of ``first_arrivals(accepted)`` whose ``time`` is after the cursor.

    A copy with a new time doesn't count if another copy of the same ``key`` with an old or missing
    time arrived before it. Ids and times settle that, so text is read from new rows only. The one exception
    is two such copies that arrived at the same instant: their text decides, and is read for those keys.

    The keys that have such an old copy are few. They are written once, so that leaving them out neither
    compares all arrivals again nor shuffles the text of new rows.
    """
    since = micros_literal(since_micros)
    new = accepted.filter(F.col(time) > since)
    new_keys = new.groupBy(F.col(key).alias("_key")).agg(F.min(F.struct("ingested_at")).alias("_new"))
    same = F.col(key).eqNullSafe(F.col("_key"))
    old = accepted.filter(F.col(time).isNull() | (F.col(time) <= since)).select(key, F.struct("ingested_at").alias("_old"))
    both = old.join(new_keys, same & (F.col("_old") <= F.col("_new")))
    both = written(both.groupBy("_key").agg(F.bool_and(F.col("_old") == F.col("_new")).alias("_tied")), "known-keys")
    firsts = first_arrivals(new.join(both, same, "left_anti"))
    tied = both.filter("_tied")
    if tied.isEmpty():
        return firsts
    return firsts.unionByName(first_arrivals(accepted.join(tied, same, "left_semi")).filter(F.col(time) > since))


def new_mail(inbox: DataFrame, consent: DataFrame, since_micros: int) -> DataFrame:
    """Consented first-arrival mail newer than the cursor, with in-flight content."""
    accepted = mail.consented(inbox, consent)
    return mail.canonical(newer_firsts(accepted, "message_id", "received_at", since_micros, mail.first_arrivals))


def new_calls(transcripts: DataFrame, since_micros: int) -> DataFrame:
    """Targeted first-arrival calls newer than the cursor, with in-flight content."""
    accepted = calls.targeted(transcripts)
    return calls.canonical(newer_firsts(accepted, "id", "recorded_at", since_micros, calls.first_arrivals))


def advance(cursors: DataFrame, polled: DataFrame) -> DataFrame:
    """Cursor table after a run: each source moves to the newest polled record time.

    Sources without new records keep their cursor; cursor rows of other (or
    retired) sources are kept unchanged.
    """
    newest = polled.groupBy(F.col("source_adapter").alias("source_name")).agg(F.max("occurred_at").alias("_new"))
    j = cursors.select("source_name", "watermark").join(newest, "source_name", "full")
    wm = F.greatest(F.col("watermark"), F.col("_new"))
    return j.select("source_name", wm.alias("watermark"),
                    (F.col("watermark").isNull() | (wm != F.col("watermark"))).alias("moved"))


def records_per_source(registry: DataFrame, polled: DataFrame) -> DataFrame:
    """New records per registered source; zero for disabled or silent sources."""
    counts = polled.groupBy(F.col("source_adapter").alias("source_name")).agg(F.count(F.lit(1)).alias("_n"))
    enabled = F.coalesce(F.col("enabled"), F.lit(False))
    return (registry.join(counts, "source_name", "left")
            .select("source_ord", "source_name", enabled.alias("enabled"),
                    F.when(enabled, F.coalesce("_n", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
                    .alias("new_records")))


def late_rows(firsts: DataFrame, cursors: DataFrame, source: str = mail.SOURCE_NAME) -> DataFrame:
    """First-arrival rows a strict cursor poll never takes: older than the cursor, arrived after it was saved."""
    cur = cursors.filter(F.col("source_name") == source).select("watermark", "updated_at")
    j = firsts.join(cur, (F.col("received_at") <= F.col("watermark")) &
                    (F.col("ingested_at") > F.col("updated_at")), "inner")
    lag = F.floor((F.unix_micros("ingested_at") - F.unix_micros("received_at")) / F.lit(1_000_000))
    return j.select("message_id", "received_at", "ingested_at", lag.cast("bigint").alias("lag_seconds"))
