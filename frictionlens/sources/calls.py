"""Call transcripts: targeting gate, first-arrival dedup and the canonical record.

Only debriefs and leader or ambassador calls whose ``targeted`` flag is true are
analysed; the meeting type must match exactly (case and blanks count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frictionlens.sources.joins import first_by

SOURCE_NAME = "call_transcripts"
SOURCE_TYPE = "transcript"
CONSENT_BASIS = "targeted-debrief-consent"
DEFAULT_ROLE = "branch_leader"
# Link scheme of the recording reference when a call has no share link.
RECORDING_SCHEME = "fathom://"
# Meeting types whose recordings may be analysed.
TARGETED_TYPES = ("post_event_debrief", "branch_leader_call", "ambassador_call")

CALL_PAYLOAD = ["id", "meeting_type", "title", "recorded_at", "speaker_role", "share_url",
                "transcript_excerpt"]


def accepted_expr():
    return F.col("meeting_type").isin(*TARGETED_TYPES) & F.coalesce(F.col("targeted"), F.lit(False))


def targeted(calls: DataFrame) -> DataFrame:
    """Rows that pass the targeting gate."""
    return calls.filter(accepted_expr())


def first_arrivals(accepted: DataFrame) -> DataFrame:
    """One row per call id: earliest ingested_at, ties by the smaller excerpt."""
    keyed = accepted.withColumn("record_id", F.concat(F.lit("transcript:"), F.col("id")))
    return first_by(keyed, "record_id", ["ingested_at", "transcript_excerpt"], CALL_PAYLOAD)


def canonical(firsts: DataFrame) -> DataFrame:
    """Canonical record columns (plus in-flight ``content``) from first-arrival call rows."""
    return firsts.select(
        "record_id",
        F.lit(SOURCE_TYPE).alias("source_type"),
        F.lit(SOURCE_NAME).alias("source_adapter"),
        F.coalesce(F.col("share_url"), F.concat(F.lit(RECORDING_SCHEME), F.col("id"))).alias("source_ref"),
        F.col("title").alias("channel"),
        F.coalesce(F.col("speaker_role"), F.lit(DEFAULT_ROLE)).alias("author_role"),
        F.col("recorded_at").alias("occurred_at"),
        F.lit(CONSENT_BASIS).alias("consent_basis"),
        F.create_map(F.lit("meeting_type"), F.col("meeting_type")).alias("metadata"),
        F.coalesce(F.col("transcript_excerpt"), F.lit("")).alias("content"),
        "meeting_type", "ingested_at",
    )


def canonical_calls(calls: DataFrame) -> DataFrame:
    """Every targeted call as a canonical record with content, ignoring cursors."""
    return canonical(first_arrivals(targeted(calls)))


def targeting_audit(calls: DataFrame) -> DataFrame:
    """Per raw meeting type and targeted flag: accepted flag, rows and distinct calls."""
    return (calls.groupBy("meeting_type", "targeted")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_calls"))
            .select("meeting_type", "targeted", accepted_expr().alias("accepted"), "n_rows", "n_calls"))
