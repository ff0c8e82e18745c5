"""Alerts that resolve when quiet, against a walk over all days. Candidates are made up for the test."""

import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone

from frictionlens.plans.store import Store
from frictionlens.streaming import resolution

START = date(2026, 1, 5)
SNAPSHOT = "theme_key string, tier string, status string, last_count bigint, last_severity int, first_alerted_at timestamp, last_alerted_at timestamp"


def at(day):
    return datetime(day.year, day.month, day.day, 9, tzinfo=timezone.utc)


def walk(candidates, snapshot):
    """Every day from the oldest alert on, one after the other."""
    state = {key.removesuffix(":urgent"): [status == "active", count, last.date()] for key, _, status, count, _, _, last in snapshot if key.endswith(":urgent")}
    days = {c[1].date() for c in candidates}
    day, out = min([*days, *[s[2] for s in state.values()]]), {}
    while day <= max(days):
        for category in {c[0] for c in candidates} | set(state):
            so_far = [c for c in candidates if c[0] == category and c[1].date() <= day]
            alert = state.setdefault(category, [False, None, None])
            if any(c[1].date() == day for c in so_far):
                worst = max(c[2] for c in so_far)
                urgent = worst >= 4 or any(c[3] for c in so_far) or (len(so_far) >= 4 and worst >= 3)
                if urgent and (not alert[0] or len(so_far) - alert[1] >= 3):
                    out[category, day] = ("re-escalated" if alert[0] else "fired", len(so_far))
                    alert[:2] = True, len(so_far)
            heard = max([c[1].date() for c in so_far], default=alert[2])
            if alert[0] and heard + timedelta(days=14) == day:
                out[category, day] = ("resolved", len(so_far))
                alert[0] = False
        day += timedelta(days=1)
    return out, {c: s[0] for c, s in state.items() if s[1] is not None}


def test_alerts_resolve_when_quiet(spark):
    rng = random.Random(2)
    candidates = []
    for category, gap in (("pay", 2), ("tools", 9), ("time", 16), (None, 12), ("rare", 45)):
        day = START
        while (day := day + timedelta(days=rng.randint(1, 2 * gap))) < START + timedelta(days=120):
            candidates += [(category, at(day), rng.choice([1, 2, 3, 3, 4]), rng.random() < 0.05) for _ in range(rng.randint(1, 3))]
    alert = lambda key, status, count, day: (key, "urgent", status, count, 4, at(day - timedelta(days=30)), at(day))
    snapshot = [alert("pay:urgent", "active", 5, START - timedelta(days=3)), alert("silent:urgent", "active", 2, START - timedelta(days=40)),
                alert("tools:urgent", "resolved", 9, START - timedelta(days=60)), alert("pay:weekly", "active", 1, START)]
    table, store = spark.createDataFrame(snapshot, SNAPSHOT), Store.fresh(spark, "resolution")
    handle = resolution.follow_alerts(store, table)
    borders = [START + timedelta(days=d) for d in (0, 20, 21, 60, 121)]
    for batch_id, (low, high) in enumerate(zip(borders, borders[1:])):
        part = [c for c in candidates if low <= c[1].date() < high]
        rows = spark.createDataFrame(part, "category string, created_at timestamp, severity int, acute boolean")
        handle(rows, batch_id)
        handle(rows, batch_id)  # stopped before the batch was noted as done
    changes = store.read(resolution.STATE).selectExpr("category", "inline(changes)").collect()
    expected, active = walk(candidates, snapshot)
    assert {(r.category, r.day): (r.change, r.cnt) for r in changes} == expected
    assert len(changes) == len(expected)
    assert set(Counter(change for change, _ in expected.values())) == {"fired", "re-escalated", "resolved"}
    final = resolution.snapshot_of(store.latest(resolution.STATE), table).collect()
    named = {r.theme_key: r.status for r in final}
    assert named["pay:weekly"] == "active" and len(final) == len(active) + 1
    assert all(named[f"{c}:urgent"] == ("active" if on else "resolved") for c, on in active.items() if c)
