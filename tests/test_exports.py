"""JSON export readers: columns, time parsing, arrival time, and a round trip of table rows.

The messages and calls written here are made up for the tests.
"""

import json
import os
import tempfile
from datetime import datetime, timezone

from frictionlens.sources import exports, mail
from tests.compare import data_dir


def _write(folder, name, objects):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(objects, fh, ensure_ascii=False, indent=2)
    return path


def test_mail_export_columns_and_times(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "a.json", [
        {"message_id": "m-1", "to": " Help@Example.ORG\t", "from_role": "branch_leader",
         "received_at": "2031-02-03T04:05:06Z", "subject": "Late.", "body": "Still waiting — 3 weeks"},
        {"message_id": "m-2", "to": None, "received_at": "not a time", "body": "no subject"},
    ])
    df = exports.read_mail_export(spark, folder)
    assert df.columns == ["message_id", "to_address", "from_role", "received_at", "subject", "body", "ingested_at"]
    rows = {r["message_id"]: r for r in df.collect()}
    assert rows["m-1"]["to_address"] == " Help@Example.ORG\t"
    assert rows["m-1"]["received_at"].replace(tzinfo=timezone.utc) == datetime(2031, 2, 3, 4, 5, 6, tzinfo=timezone.utc)
    assert rows["m-2"]["received_at"] is None and rows["m-2"]["subject"] is None
    assert all(r["ingested_at"] is not None for r in rows.values())


def test_call_export_columns(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "calls.json", [
        {"id": "c-1", "meeting_type": "post_event_debrief", "targeted": True, "title": "Debrief — booth",
         "recorded_at": "2031-03-04T21:48:00Z", "speaker_role": None, "share_url": None,
         "transcript_excerpt": "It went fine."},
        {"id": "c-2", "meeting_type": "all_hands", "title": "All hands", "recorded_at": "2031-03-05T11:07:00Z"},
    ])
    df = exports.read_call_export(spark, folder)
    assert df.columns == ["id", "meeting_type", "targeted", "title", "recorded_at", "speaker_role",
                          "share_url", "transcript_excerpt", "ingested_at"]
    rows = {r["id"]: r for r in df.collect()}
    assert rows["c-1"]["targeted"] is True and rows["c-2"]["targeted"] is None


def test_mail_table_round_trip(spark):
    """Rows of the odd mail table written as an export read back equal, and gate the same way."""
    table = spark.read.parquet(os.path.join(data_dir("odd"), "inbox_mail.parquet"))
    cols = ["message_id", "to_address", "from_role", "received_at", "subject", "body"]
    rows = table.select(*cols).collect()
    objects = [{"message_id": r["message_id"], "to": r["to_address"], "from_role": r["from_role"],
                "received_at": None if r["received_at"] is None else
                r["received_at"].strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
                "subject": r["subject"], "body": r["body"]} for r in rows]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "odd.json", objects)
    back = exports.read_mail_export(spark, folder)
    assert back.count() == len(rows)
    key = ["message_id", "to_address", "from_role", "received_at", "subject", "body"]
    assert back.select(*key).exceptAll(table.select(*key)).count() == 0
    assert table.select(*key).exceptAll(back.select(*key)).count() == 0
    consent = spark.read.parquet(os.path.join(data_dir("odd"), "inbox_consent.parquet"))
    gate = mail.consent_audit(back, consent).select("address", "consented", "n_rows")
    assert gate.exceptAll(mail.consent_audit(table, consent).select("address", "consented", "n_rows")).count() == 0
