"""Counts of arriving mail, against a day-by-day count that remembers everything. The mail is made up for the test."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from frictionlens.plans.store import Store
from frictionlens.streaming import arrivals

START = datetime(2026, 1, 5, tzinfo=timezone.utc)
INBOX = "help@example.org"


def made_up_mail(rng):
    rows = []
    for i in range(400):
        sent = START + timedelta(days=rng.randrange(50), minutes=rng.randrange(0, 1440, 360))
        for _ in range(rng.choice([1, 1, 2, 3])):
            arrived = sent + timedelta(days=rng.choice([0, 0, 0, 3, 13, 14, 15, 30]))
            rows.append((rng.choice([f"m{i}", f"m{i}", None]), rng.choice([INBOX, " Help@Example.org", INBOX, "me@example.net"]), rng.choice([sent, sent, sent, sent, None]), arrived))
    return rows


def day_by_day(rows):
    rows = [r for r in rows if r[1].strip().lower() == INBOX and r[2] is not None]
    seen, newest, out = set(), None, {}
    for day in sorted({r[3].date() for r in rows}):
        today, counts = [r for r in rows if r[3].date() == day], Counter()
        for r in today:
            if newest is not None and r[2] < newest - timedelta(days=14):
                counts["late"] += 1
            elif (r[0], r[2]) in seen:
                counts["repeated"] += 1
            else:
                seen.add((r[0], r[2]))
                counts["new"] += 1
        newest = max([r[2] for r in today] + ([newest] if newest else []))
        out[day] = (counts["new"], counts["repeated"], counts["late"])
    return out


def test_counts_over_restarts_and_replays(spark):
    rows = made_up_mail(random.Random(5))
    consent = spark.createDataFrame([(INBOX, "notice")], "address string, consent_basis string")
    store = Store.fresh(spark, "arrivals")
    handle = arrivals.arrivals_batch(consent, store)
    last = max(r[3] for r in rows)
    borders = [START, START + timedelta(days=1), START + timedelta(days=9), START + timedelta(days=30), START + timedelta(days=33), last + timedelta(days=1)]
    for batch_id, (low, high) in enumerate(zip(borders, borders[1:])):
        part = spark.createDataFrame([r for r in rows if low <= r[3] < high], arrivals.SCHEMA)
        handle(part, batch_id)
        if batch_id % 2:
            handle(part, batch_id)  # stopped before the batch was noted as done
    days = store.read(arrivals.DAYS).drop("newest", "batch_id")
    expected = day_by_day(rows)
    assert {r.day: (r.new_messages, r.repeated_rows, r.late_rows) for r in days.collect()} == expected
    late = store.read(arrivals.LATE)
    assert late.count() == sum(n for *_, n in expected.values()) > 0
    # Only two weeks are remembered.
    memory = store.read(arrivals.REMEMBERED).filter(F.col(arrivals.PLACE) == (len(borders) - 2) % 2)
    newest = max(r[2] for r in rows if r[2] and r[1] != "me@example.net")
    assert memory.agg(F.min(F.unix_seconds("received_at"))).first()[0] >= (newest - timedelta(days=14)).timestamp()
