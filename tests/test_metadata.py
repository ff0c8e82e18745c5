"""Record metadata of the first accepted arrival, with and without ties in arrival time.

The mail and call rows are made up for the test.
"""

from frictionlens.sources import calls, mail
from frictionlens.sources.records import metadata_lookup

MAIL = [
    # m1: two copies at the same instant that differ in role; the smaller body decides.
    ("m1", "help@example.org", "brand_ambassador", "2026-01-05 10:00:00", "s", "b-body", "2026-01-06 08:00:00"),
    ("m1", "help@example.org", None, "2026-01-05 10:00:00", "s", "a-body", "2026-01-06 08:00:00"),
    # m2: the earlier copy wins even though a later one has another role.
    ("m2", " HELP@example.org ", "branch_leader", "2026-01-05 11:00:00", "s", "z", "2026-01-06 08:00:00"),
    ("m2", "help@example.org", "brand_ambassador", "2026-01-05 11:00:00", "s", "a", "2026-01-07 08:00:00"),
    # m3: the first copy went to a personal inbox and is refused; the accepted one counts.
    ("m3", "someone@example.net", "brand_ambassador", "2026-01-05 12:00:00", "s", "x", "2026-01-06 07:00:00"),
    ("m3", "ideas@example.org", "brand_ambassador", "2026-01-05 12:00:00", "s", "x", "2026-01-06 09:00:00"),
    # m4: only a personal inbox: no metadata.
    ("m4", "someone@example.net", "branch_leader", "2026-01-05 13:00:00", "s", "x", "2026-01-06 07:00:00"),
]
CONSENT = [("help@example.org", "notice", "2026-01-01 00:00:00"), ("ideas@example.org", "notice", "2026-01-01 00:00:00")]
CALLS = [
    ("c1", "post_event_debrief", True, "Debrief A", "2026-01-05 18:00:00", "brand_ambassador", None, "bbb",
     "2026-01-06 08:00:00"),
    ("c1", "post_event_debrief", True, "Debrief B", "2026-01-05 18:00:00", None, None, "aaa", "2026-01-06 08:00:00"),
    ("c2", "all_hands", True, "All hands", "2026-01-05 18:00:00", None, None, "x", "2026-01-06 08:00:00"),
]


def _frames(spark):
    m = spark.createDataFrame(MAIL, "message_id string, to_address string, from_role string, received_at string, "
                                    "subject string, body string, ingested_at string")
    m = m.selectExpr("message_id", "to_address", "from_role", "cast(received_at as timestamp) as received_at",
                     "subject", "body", "cast(ingested_at as timestamp) as ingested_at")
    c = spark.createDataFrame(CONSENT, "address string, consent_basis string, added_at string")
    t = spark.createDataFrame(CALLS, "id string, meeting_type string, targeted boolean, title string, "
                                     "recorded_at string, speaker_role string, share_url string, "
                                     "transcript_excerpt string, ingested_at string")
    t = t.selectExpr("id", "meeting_type", "targeted", "title", "cast(recorded_at as timestamp) as recorded_at",
                     "speaker_role", "share_url", "transcript_excerpt", "cast(ingested_at as timestamp) as ingested_at")
    return m, c, t


def test_lookup_equals_canonical_records(spark):
    m, c, t = _frames(spark)
    ids = spark.createDataFrame([(f"email:m{i}",) for i in range(1, 5)] + [("transcript:c1",), ("transcript:c2",),
                                                                          ("email:nope",)], "record_id string")
    got = {r["record_id"]: (r["channel"], r["author_role"], r["source_type"])
           for r in metadata_lookup(m, c, t)(ids).collect()}
    assert got == {
        "email:m1": ("help@example.org", "branch_leader", "email"),
        "email:m2": ("help@example.org", "branch_leader", "email"),
        "email:m3": ("ideas@example.org", "brand_ambassador", "email"),
        "transcript:c1": ("Debrief B", "branch_leader", "transcript"),
    }
    full = mail.canonical_mail(m, c).select("record_id", "channel", "author_role", "source_type").unionByName(
        calls.canonical_calls(t).select("record_id", "channel", "author_role", "source_type"))
    assert {r["record_id"]: (r["channel"], r["author_role"], r["source_type"]) for r in full.collect()} == got
