"""Record metadata lookup for quotes and evidence.

Evidence needs the channel, author role and source type of a few records.  The
lookup first narrows the raw mail and call rows to the requested ids (a
semi-join on the raw key) and only then applies the gate and first-arrival
dedup, so quotes for a handful of records never re-deduplicate the whole inbox
and, in the common case, never read message text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frictionlens.sources import calls, mail
from frictionlens.sources.joins import written

MAIL_PREFIX = "email:"
CALL_PREFIX = "transcript:"


def _earliest_fields(rows: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Per ``key``: smallest and largest ``fields`` among its earliest-ingested rows (``_lo``, ``_hi``).

    When the two are equal the earliest copies agree and the key is settled
    from these few narrow columns; only the other keys need the full
    first-arrival tie-break, which reads the text. A missing time is the earliest.
    """
    age = F.coalesce(-F.unix_micros("ingested_at"), F.lit(2**63 - 1)).alias("age")
    both = rows.groupBy(key).agg(F.min(F.struct("ingested_at", *fields)).alias("_lo"), F.max(F.struct(age, *fields)).alias("_hi"))
    agree = reduce(lambda x, y: x & y, [F.col(f"_lo.{f}").eqNullSafe(F.col(f"_hi.{f}")) for f in fields])
    return both.select(key, "_lo", agree.alias("_agree"))


def metadata_lookup(inbox: DataFrame, consent: DataFrame, transcripts: DataFrame):
    """Return ``lookup(ids) -> DataFrame[record_id, channel, author_role, source_type]``.

    The metadata of a record is that of its first accepted arrival.  Message
    and transcript text decide the first arrival only when two copies arrived at
    the same instant and differ in channel or role, so the text columns are read
    only for such records; for all others the lookup scans ids, addresses,
    roles and arrival times.

    The per-record aggregates (one small row per requested record) are written once, so the text scan is
    left out of the plan entirely in the common case instead of running next to a join that turns out empty.
    """
    cols = ["record_id", "channel", "author_role", "source_type"]

    def lookup(ids: DataFrame) -> DataFrame:
        rid = F.col("record_id")
        mail_ids = (ids.filter(rid.startswith(MAIL_PREFIX))
                    .select(F.substring(rid, F.lit(len(MAIL_PREFIX) + 1), F.length(rid)).alias("message_id")).distinct())
        call_ids = (ids.filter(rid.startswith(CALL_PREFIX))
                    .select(F.substring(rid, F.lit(len(CALL_PREFIX) + 1), F.length(rid)).alias("id")).distinct())

        mail_rows = mail.consented(inbox.select("message_id", "to_address", "from_role", "ingested_at")
                                   .join(mail_ids, "message_id", "left_semi"), consent)
        per_mail = written(_earliest_fields(mail_rows, "message_id", ["channel", "from_role"]), "mail-metadata")
        call_rows = calls.targeted(transcripts.select("id", "meeting_type", "targeted", "title", "speaker_role",
                                                      "ingested_at").join(call_ids, "id", "left_semi"))
        per_call = written(_earliest_fields(call_rows, "id", ["title", "speaker_role"]), "call-metadata")

        parts = [
            per_mail.filter("_agree").select(
                F.concat(F.lit(MAIL_PREFIX), F.col("message_id")).alias("record_id"),
                F.col("_lo.channel").alias("channel"),
                F.coalesce(F.col("_lo.from_role"), F.lit(mail.DEFAULT_ROLE)).alias("author_role"),
                F.lit(mail.SOURCE_TYPE).alias("source_type")),
            per_call.filter("_agree").select(
                F.concat(F.lit(CALL_PREFIX), F.col("id")).alias("record_id"),
                F.col("_lo.title").alias("channel"),
                F.coalesce(F.col("_lo.speaker_role"), F.lit(calls.DEFAULT_ROLE)).alias("author_role"),
                F.lit(calls.SOURCE_TYPE).alias("source_type")),
        ]
        mail_tied = per_mail.filter("not _agree").select("message_id")
        if not mail_tied.isEmpty():
            parts.append(mail.canonical_mail(inbox.join(mail_tied, "message_id", "left_semi"), consent).select(*cols))
        call_tied = per_call.filter("not _agree").select("id")
        if not call_tied.isEmpty():
            parts.append(calls.canonical_calls(transcripts.join(call_tied, "id", "left_semi")).select(*cols))
        return reduce(DataFrame.unionByName, parts)

    return lookup
