"""Watches mail arrive: new, repeated and too-late messages per day, with a memory of two weeks of messages.

Mail older than two weeks before the newest one of earlier days is too late: its message may be forgotten already, so it
counts as neither new nor repeated. The limit only rises, so a message can be forgotten once it lies below.

What is remembered is written to two places in turn. A batch reads what the one before left and writes the other place, so a
batch that stopped half-way can run again, and old memories are overwritten. A micro-batch may hold several arrival days.
Arrival days must come in order.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frictionlens.plans.store import Store
from frictionlens.sources import mail
from frictionlens.streaming import ingest

#: Texts are not read.
SCHEMA = T.StructType([f for f in ingest.MAIL_SCHEMA if f.name in ("message_id", "to_address", "received_at", "ingested_at")])
DAYS_KEPT = 14
MESSAGE = ["message_id", "received_at"]
DAYS, LATE, REMEMBERED, PLACE = "arrival_days", "late_mail", "remembered_mail", "place"


def _newest(days: DataFrame | None) -> int | None:
    """The newest message time of some days in microseconds; None without days."""
    return None if days is None else days.agg(F.max(F.unix_micros("newest"))).first()[0]


def _limits(rows: DataFrame, before: int | None, days_kept: int) -> DataFrame:
    """Per day of ``rows`` the newest message and the oldest time that is not too late, given the newest one ``before`` them."""
    days = rows.groupBy("day").agg(F.max("received_at").alias("newest"))
    earlier = F.max("newest").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))  # one row per day
    high = F.greatest(earlier, F.timestamp_micros(F.lit(before).cast("bigint")))
    return days.select("day", "newest", (high - F.make_dt_interval(F.lit(days_kept))).alias("limit"))


def arrivals_batch(consent: DataFrame, store: Store, days_kept: int = DAYS_KEPT):
    """foreachBatch handler: counts per arrival day, the late rows, and what is remembered for the next batch."""

    def handle(df: DataFrame, batch_id: int) -> None:
        accepted = mail.consented(df, consent).filter(F.col("received_at").isNotNull() & F.col("ingested_at").isNotNull())
        rows = accepted.select("message_id", "channel", "received_at", "ingested_at", F.to_date("ingested_at").alias("day")).persist(StorageLevel.MEMORY_AND_DISK)
        days = store.read(DAYS)
        before = None if days is None else _newest(days.filter(F.col(ingest.BATCH) < batch_id))
        limits = _limits(rows, before, days_kept).persist(StorageLevel.MEMORY_AND_DISK)
        # One row per arrival day of the batch.
        marked = rows.join(F.broadcast(limits), "day").withColumn("late", F.coalesce(F.col("received_at") < F.col("limit"), F.lit(False)))
        store.write_run(LATE, marked.filter("late").select("message_id", "channel", "received_at", "ingested_at"), batch_id, ingest.BATCH)

        messages = marked.filter(~F.col("late")).groupBy(*MESSAGE).agg(F.min("day").alias("day"))
        memory = store.read(REMEMBERED) if batch_id else None
        if memory is not None:
            memory = memory.filter(F.col(PLACE) == (batch_id - 1) % 2).select(*MESSAGE)
            old = memory.select(*[F.col(c).alias(f"_{c}") for c in MESSAGE])
            messages = messages.join(old, F.col("message_id").eqNullSafe(F.col("_message_id")) & (F.col("received_at") == F.col("_received_at")), "left_anti")
        messages = messages.persist(StorageLevel.MEMORY_AND_DISK)
        new = messages.groupBy("day").agg(F.count(F.lit(1)).alias("new_messages"))
        counts = marked.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), F.count_if("late").alias("late_rows"), F.max("newest").alias("newest"))
        counts = counts.join(new, "day", "left").withColumn("new_messages", F.coalesce("new_messages", F.lit(0)))

        known = messages.select(*MESSAGE) if memory is None else memory.unionByName(messages.select(*MESSAGE))
        newest = max(before or 0, _newest(limits) or 0)
        kept = known.filter(F.col("received_at") >= F.timestamp_micros(F.lit(newest)) - F.make_dt_interval(F.lit(days_kept)))
        store.write_run(REMEMBERED, kept, batch_id % 2, PLACE)
        repeated = F.col("rows") - F.col("late_rows") - F.col("new_messages")
        store.write_run(DAYS, counts.select("day", "new_messages", repeated.alias("repeated_rows"), "late_rows", "newest"), batch_id, ingest.BATCH)
        for frame in (messages, limits, rows):
            frame.unpersist()

    return handle


def stream_mail_arrivals(spark: SparkSession, landing: str, consent: DataFrame, store: Store, checkpoint: str, max_files: int = 1) -> DataFrame:
    """One row per arrival day with accepted mail; the store's ``late_mail`` lists what came too late, without text."""
    ingest.run(ingest.file_stream(spark, landing, SCHEMA, max_files), arrivals_batch(consent, store), checkpoint, "mail_arrivals")
    days = store.read(DAYS)
    if days is None:
        return spark.createDataFrame([], "day date, new_messages bigint, repeated_rows bigint, late_rows bigint")
    return days.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("new_messages", "repeated_rows", "late_rows")])
