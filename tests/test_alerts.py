"""Alert decisions and the daily replay against a brute-force Python fold (made-up signals)."""

import random
from datetime import date, datetime, timedelta

from frictionlens.operators import alerts, rollup

STATE_SCHEMA = ("theme_key string, tier string, status string, last_count long, last_severity int, "
                "first_alerted_at timestamp, last_alerted_at timestamp")
CAND_SCHEMA = "candidate_id string, category string, severity int, urgency int, acute boolean, created_at timestamp"


def cands(spark, rows):
    return spark.createDataFrame(rows, CAND_SCHEMA)


def state(spark, rows):
    return spark.createDataFrame(rows, STATE_SCHEMA)


T0 = datetime(2026, 1, 5, 9, 0)


def test_suppression_and_reescalation(spark):
    rows = []
    for cat, n in [("grown2", 5), ("grown3", 6), ("fresh", 4), ("resolved", 4), ("calm", 5)]:
        for i in range(n):
            sev = 2 if cat == "calm" else 3
            rows.append((f"{cat}-{i}", cat, sev, 1, False, T0 + timedelta(hours=i)))
    st = state(spark, [
        ("grown2:urgent", "urgent", "active", 3, 3, T0 - timedelta(days=30), T0 - timedelta(days=3)),
        ("grown3:urgent", "urgent", "active", 3, 5, T0 - timedelta(days=30), T0 - timedelta(days=3)),
        ("resolved:urgent", "urgent", "resolved", 2, 3, T0 - timedelta(days=60), T0 - timedelta(days=40)),
    ])
    fired = {r.category: r for r in alerts.fired_alerts(cands(spark, rows), st).collect()}
    assert set(fired) == {"grown3", "fresh", "resolved"}
    assert fired["grown3"].is_reescalation and fired["grown3"].prior_count == 3
    assert not fired["resolved"].is_reescalation and fired["resolved"].prior_count is None
    run = datetime(2026, 1, 6, 6, 0)
    new = {r.theme_key: r for r in alerts.upsert_state(st, alerts.fired_alerts(cands(spark, rows), st), run).collect()}
    assert new["grown2:urgent"].last_count == 3 and new["grown2:urgent"].last_alerted_at < run
    assert new["resolved:urgent"].status == "active"
    assert new["resolved:urgent"].first_alerted_at == T0 - timedelta(days=60)
    assert new["fresh:urgent"].first_alerted_at == run and new["fresh:urgent"].last_count == 4
    again = alerts.fired_alerts(cands(spark, rows), spark.createDataFrame(list(new.values()), STATE_SCHEMA))
    assert again.count() == 0


def test_tier_and_reason(spark):
    rows = [("a", "x", 4, 1, False, T0), ("b", "y", 2, 5, False, T0), ("c", "z", 1, 1, True, T0)]
    rows += [(f"s{i}", "w", 3, 1, False, T0) for i in range(4)]
    cfg = spark.createDataFrame([("x", "Ex", None)], "category string, label string, issue_text string")
    got = {r.category: r for r in rollup.tier_decision(cands(spark, rows), cfg.selectExpr("*", "1 as ord")).collect()}
    assert got["x"].tier == "urgent" and got["x"].reason == "high-severity grade (4/5)" and got["x"].label == "Ex"
    assert got["y"].tier == "trend" and got["y"].reason is None and got["y"].label == "y"
    assert got["z"].reason == "high-severity signal (someone may step back/leave)"
    assert got["w"].reason == "fast-spreading — 4 leaders/ambassadors raised it this cycle"


def brute_replay(rows, start):
    days = sorted({r[5].date() for r in rows})
    st = dict(start)
    fires = []
    for d in days:
        upto = [r for r in rows if r[5].date() <= d]
        for cat in sorted({r[1] for r in upto}):
            mine = [r for r in upto if r[1] == cat]
            cnt, sev, acute = len(mine), max(r[2] for r in mine), any(r[4] for r in mine)
            urgent = sev >= 4 or acute or (cnt >= 4 and sev >= 3)
            active, last = st.get(cat, (False, None))
            if urgent and (not active or cnt - last >= 3):
                fires.append((cat, d, cnt, sev, active))
                st[cat] = (True, cnt)
    return sorted(fires)


def test_replay_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        cat = rng.choice(["a", "b", "c"])
        rows.append((f"k{i}", cat, rng.choice([1, 2, 3, 3, 4]), 1, rng.random() < 0.01,
                     T0 + timedelta(days=rng.randint(0, 40), minutes=rng.randint(0, 600))))
    st = state(spark, [("a:urgent", "urgent", "active", 5, 3, T0, T0),
                       ("b:urgent", "urgent", "resolved", 1, 3, T0, T0)])
    got = sorted((r.category, r.day, r.cnt, r.max_severity, r.is_reescalation)
                 for r in alerts.replay(cands(spark, rows), st).collect())
    assert got == brute_replay(rows, {"a": (True, 5)})
    assert any(f[4] for f in got) and any(not f[4] for f in got)


def test_cumulative_by_day(spark):
    rows = [("1", "a", 2, 1, False, T0), ("2", "a", 4, 1, False, T0 + timedelta(days=2)),
            ("3", "a", 1, 1, True, T0 + timedelta(days=2))]
    got = [(r.day, r.new_cnt, r.cum_cnt, r.cum_max_severity, r.cum_any_acute)
           for r in rollup.cumulative_by_day(cands(spark, rows)).orderBy("day").collect()]
    assert got == [(date(2026, 1, 5), 1, 1, 2, False), (date(2026, 1, 7), 2, 3, 4, True)]
