"""Inbox mail: consent gate, first-arrival dedup and the canonical record.

Mail is only analysed when it was sent to an inbox listed in ``inbox_consent``;
personal inboxes are refused before anything else happens.  A message can be
delivered more than once; the copy that arrived first (earliest ``ingested_at``,
then the smaller body) is the one that counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frictionlens.functions.text import ascii_trim, normalise_address
from frictionlens.sources.joins import first_by

SOURCE_NAME = "inbox_mail"
SOURCE_TYPE = "email"
DEFAULT_ROLE = "branch_leader"
# Link scheme of a message reference: <scheme><inbox>/<message_id>.
MESSAGE_SCHEME = "gmail://"

MAIL_PAYLOAD = ["message_id", "to_address", "from_role", "received_at", "subject", "body",
                "channel", "consent_basis"]


def consented(mail: DataFrame, consent: DataFrame) -> DataFrame:
    """Mail rows whose normalised recipient is a consented inbox, with ``channel`` and ``consent_basis``.

    The consent list is small and size-checked, so the gate is a broadcast hash
    join: no shuffle of the mail, and the one very busy inbox causes no skew.
    """
    allow = consent.select(F.col("address").alias("channel"), "consent_basis")
    gated = mail.withColumn("channel", normalise_address(F.col("to_address")))
    return gated.join(allow, "channel", "inner")


def first_arrivals(accepted: DataFrame) -> DataFrame:
    """One row per message: the accepted copy that arrived first (ties: smaller body)."""
    keyed = accepted.withColumn("record_id", F.concat(F.lit("email:"), F.col("message_id")))
    return first_by(keyed, "record_id", ["ingested_at", "body"], MAIL_PAYLOAD)


def mail_content(subject, body):
    """Subject (trimmed, trailing dots removed) + '. ' + body; nulls read as ''."""
    subj = F.regexp_replace(ascii_trim(F.coalesce(subject, F.lit(""))), r"\.+$", "")
    return F.concat(subj, F.lit(". "), F.coalesce(body, F.lit("")))


def canonical(firsts: DataFrame) -> DataFrame:
    """Canonical record columns (plus in-flight ``content``) from first-arrival mail rows."""
    return firsts.select(
        "record_id",
        F.lit(SOURCE_TYPE).alias("source_type"),
        F.lit(SOURCE_NAME).alias("source_adapter"),
        F.concat(F.lit(MESSAGE_SCHEME), F.col("channel"), F.lit("/"), F.col("message_id")).alias("source_ref"),
        "channel",
        F.coalesce(F.col("from_role"), F.lit(DEFAULT_ROLE)).alias("author_role"),
        F.col("received_at").alias("occurred_at"),
        "consent_basis",
        F.create_map(F.lit("inbox"), F.col("channel")).alias("metadata"),
        mail_content(F.col("subject"), F.col("body")).alias("content"),
        "message_id", "received_at", "ingested_at",
    )


def canonical_mail(mail: DataFrame, consent: DataFrame) -> DataFrame:
    """Every consented message as a canonical record with content, ignoring cursors."""
    return canonical(first_arrivals(consented(mail, consent)))


def consent_audit(mail: DataFrame, consent: DataFrame) -> DataFrame:
    """Per normalised recipient: consented flag, raw rows and distinct messages."""
    allow = consent.select(F.col("address"), F.lit(True).alias("consented")).distinct()
    per_address = (mail.select(normalise_address(F.col("to_address")).alias("address"), "message_id")
                   .groupBy("address")
                   .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("message_id").alias("n_messages")))
    return (per_address.join(allow, "address", "left")
            .select("address", F.coalesce("consented", F.lit(False)).alias("consented"), "n_rows", "n_messages"))


def first_wins(mail: DataFrame) -> DataFrame:
    """One row per message_id over all mail (consented or not): first arrival plus copy count."""
    firsts = first_by(mail, "message_id", ["ingested_at", "body"], ["to_address", "received_at"],
                      extra={"copies": F.count(F.lit(1))})
    return firsts.select("message_id", "to_address", "received_at", "ingested_at", "copies")
