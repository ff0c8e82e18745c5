"""A poll gives the same records as taking all first arrivals and then those after the cursor.

The mail rows are made up for the test.
"""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from frictionlens.sources import mail, registry

START = datetime(2026, 3, 1)
SCHEMA = ("message_id string, to_address string, from_role string, received_at timestamp, subject string, body string, "
          "ingested_at timestamp")


def inbox(spark, rows):
    at = lambda hours: None if hours is None else START + timedelta(hours=hours)
    return spark.createDataFrame([(i, to, None, at(received), "s", body, at(ingested)) for i, to, received, body, ingested in rows], SCHEMA)


def since(spark, hours):
    return spark.range(1).select(F.unix_micros(F.lit(START + timedelta(hours=hours)))).first()[0]


def consent(spark):
    return spark.createDataFrame([("help@example.org", "notice")], "address string, consent_basis string")


def ids(records):
    return sorted((r.record_id or "", r.content) for r in records.select("record_id", "content").collect())


def test_a_new_copy_of_an_old_message_is_not_new(spark):
    to = "help@example.org"
    rows = [("old", to, 1, "a", 2), ("old", to, 20, "b", 21), ("new", to, 20, "c", 21), ("new", to, 1, "d", 30),
            ("tie", to, 20, "a", 21), ("tie", to, 1, "b", 21), ("lost", to, 20, "b", 21), ("lost", to, None, "a", 21),
            ("refused", "me@example.net", 20, "e", 21), ("other", "me@example.net", 1, "f", 2), ("other", to, 20, "g", 21)]
    found = ids(registry.new_mail(inbox(spark, rows), consent(spark), since(spark, 10)))
    assert found == [("email:new", "s. c"), ("email:other", "s. g"), ("email:tie", "s. a")]


def test_polls_agree_with_filtering_all_first_arrivals(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, *(f"m{i}" for i in range(60))]), rng.choice(["help@example.org", "x@example.org"]),
             rng.choice([None, 1, 2, 3]), rng.choice("abc"), rng.choice([None, 4, 5, 6])) for _ in range(300)]
    table, allow = inbox(spark, rows), consent(spark)
    for hours in (0, 1, 2, 3):
        cursor = since(spark, hours)
        every = mail.canonical_mail(table, allow).filter(F.col("occurred_at") > registry.micros_literal(cursor))
        assert ids(registry.new_mail(table, allow, cursor)) == ids(every)


def test_the_cursor_reaches_the_scan_of_texts(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/inbox_mail.parquet")
    plan = registry.new_mail(table, consent(spark), since(spark, 0))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "body" in line.split("Batched")[0]]
    assert scans and all("GreaterThan(received_at" in line for line in scans)


def test_a_poll_reads_each_new_text_once_and_known_keys_are_settled_before(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/inbox_mail.parquet")
    plan = registry.new_mail(table, consent(spark), since(spark, 0))._jdf.queryExecution().executedPlan().toString()
    assert len([line for line in plan.splitlines() if "FileScan" in line and "to_address" in line]) == 1
