"""Runs an external scorer from within the frequent job.

A scorer is any Python callable that takes a record (a dictionary with ``record_id``, ``source_type``, ``channel``,
``author_role``, ``occurred_at``, ``content`` and ``prompt``, the text a hosted scorer receives) and returns its reply text.
Spark deals the records to its tasks, and each task calls the scorer for one record after the other. A call that fails,
and a reply that can't be read, spoil nothing else: the record is stored, set aside without its text, and sent again by the next run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frictionlens.functions.text import iso_utc
from frictionlens.operators import extract
from frictionlens.plans.context import Context
from frictionlens.plans.erasure import consent_in_force
from frictionlens.plans.store import Store, run_id
from frictionlens.sources import calls, mail
from frictionlens.sources.joins import written
from frictionlens.sources.records import CALL_PREFIX, MAIL_PREFIX
from frictionlens.sources.registry import micros_literal

Scorer = Callable[[dict], str]
SET_ASIDE = "unscored"
SENT = ["record_id", "source_type", "channel", "author_role", "occurred_at", "content"]


def prompt():
    """The text a scorer receives for a record."""
    return F.concat(F.lit("SOURCE: "), F.col("source_type"), F.lit(" via "), F.col("channel"), F.lit("\nAUTHOR ROLE: "), F.col("author_role"),
                    F.lit("\nWHEN: "), iso_utc(F.col("occurred_at")), F.lit("\n\n"), F.col("content"))


def replies_of(records: DataFrame, scorer: Scorer) -> DataFrame:
    """record_id, response (null where the scorer failed) and error of each record."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for record in batch.to_pylist():
                reply, error = None, None
                try:
                    reply = scorer(record)
                except Exception as e:
                    error = type(e).__name__
                out.append((record["record_id"], reply if isinstance(reply, str) else None, error))
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in zip(*out, strict=True)] if out else [pa.array([], pa.string())] * 3,
                                             ["record_id", "response", "error"])

    return records.select(*SENT, prompt().alias("prompt")).mapInArrow(scored, "record_id string, response string, error string")


def records_again(ctx: Context, store: Store, ids: DataFrame) -> DataFrame:
    """The records of ``ids`` with their texts, read from the sources anew; those without consent are left out."""
    own = lambda prefix, name: ids.filter(F.col("record_id").startswith(prefix)).select(F.expr(f"substring(record_id, {len(prefix) + 1})").alias(name))
    mails = ctx.inbox_mail.join(own(MAIL_PREFIX, "message_id"), "message_id", "left_semi")
    talks = ctx.call_transcripts.join(own(CALL_PREFIX, "id"), "id", "left_semi")
    return mail.canonical_mail(mails, consent_in_force(ctx.inbox_consent, store)).select(*SENT).unionByName(calls.canonical_calls(talks).select(*SENT))


def by_scorer(store: Store, run_micros: int, scorer: Scorer):
    """An analyzer for ``ingest`` that sends each polled record, and those set aside by the run before, to ``scorer``."""
    run = run_id(run_micros)

    def analyze(ctx: Context, polled: DataFrame) -> DataFrame:
        records = polled.select(*SENT)
        failed = store.latest(SET_ASIDE, before=run)
        if failed is not None and not failed.isEmpty():
            records = records.unionByName(records_again(ctx, store, failed).join(records.select("record_id"), "record_id", "left_anti"))
        replies = written(replies_of(records, scorer), "scorer-replies")  # each record is sent once, however often replies are read
        replies = replies.withColumn("reply_id", F.lit(0).cast("bigint")).withColumn("scored_at", micros_literal(run_micros))
        read = extract.parse_extraction(replies)
        store.write_run(SET_ASIDE, read.filter(~F.col("readable")).select("record_id", F.coalesce("error", F.lit("unreadable")).alias("error")), run)
        return extract.stored_candidates(replies.drop("error"))

    return analyze
