"""Scorer replies: parsing, clamping, defaults and quarantine.

The replies below are made up for the tests, including the broken ones.
"""

from frictionlens.operators import extract
from frictionlens.functions.text import clamp_grade

REPLIES = [
    (1, "email:a", "2026-01-05 10:00:00", '{"pain_points": [{"category": "money", "issue_text": "slow", '
                                          '"severity": 9, "urgency": -2, "evidence_snippet": "' + "x" * 250 + '", '
                                          '"confidence": 0.4, "acute": true}, {"category": "events", '
                                          '"severity": 3.9, "urgency": null}]}'),
    (2, "email:b", "2026-01-05 11:00:00", '{"pain_points": []}'),
    (3, "email:c", "2026-01-05 12:00:00", "Sorry, I could not read this message."),
    (4, "email:d", "2026-01-05 13:00:00", '```json\n{"pain_points": []}\n```'),
    (5, "email:e", "2026-01-05 14:00:00", "null"),
    (6, "email:f", "2026-01-05 15:00:00", '{"themes": []}'),
    (7, "email:g", "2026-01-05 16:00:00", '{"pain_points": [{"category": "money", "sev'),
    (8, "email:h", "2026-01-05 17:00:00", None),
    (9, "email:a", "2026-01-06 10:00:00", '{"pain_points": [{"category": "late", "severity": 0.5}]}'),
    (10, "email:i", "2026-01-05 18:00:00", '{"pain_points": [{"category": "x", "severity": "3"}]} trailing'),
    (11, "email:j", "2026-01-05 19:00:00", "{'pain_points': []}"),
]


def replies(spark):
    df = spark.createDataFrame(REPLIES, "reply_id long, record_id string, scored_at string, response string")
    return df.selectExpr("reply_id", "record_id", "cast(scored_at as timestamp) as scored_at", "response")


def test_flatten_clamp_defaults(spark):
    rows = {(r.reply_id, r.pos): r for r in extract.structured_extract(replies(spark)).collect()}
    assert set(rows) == {(1, 0), (1, 1), (9, 0)}
    a = rows[(1, 0)]
    assert (a.severity, a.urgency, len(a.evidence_snippet), a.confidence, a.acute) == (5, 1, 200, 0.4, True)
    b = rows[(1, 1)]
    assert (b.severity, b.urgency, b.confidence, b.acute, b.issue_text) == (3, 1, 0.7, False, None)
    assert b.candidate_id == "cand:email:a:1"
    assert rows[(9, 0)].severity == 1


def test_quarantine_lists_unreadable(spark):
    got = sorted(r.reply_id for r in extract.quarantined(replies(spark)).collect())
    assert got == [3, 4, 5, 6, 7, 8, 10, 11]


def test_first_reply_per_record_counts(spark):
    got = sorted((r.record_id, r.candidate_id) for r in extract.stored_candidates(replies(spark)).collect())
    assert got == [("email:a", "cand:email:a:0"), ("email:a", "cand:email:a:1")]


def test_clamp_examples(spark):
    df = spark.createDataFrame([(9.0,), (-2.0,), (3.9,), (0.5,), (None,), (float("inf"),), (5.0,)], "g double")
    assert [r[0] for r in df.select(clamp_grade(df.g)).collect()] == [5, 1, 3, 1, 1, 5, 5]
