"""Reports and jobs over the external services' replies, against plain Python over the same rows."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from frictionlens.operators import themes
from frictionlens.plans import batch, jobs
from frictionlens.plans.context import Context, DeliveredContext
from frictionlens.plans.store import Store
from frictionlens.sources import exports


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_alert_history_sums_up_all_firings(spark, folder):
    fires = defaultdict(list)
    for r in batch.alert_replay(spark, folder).collect():
        fires[r.category and f"{r.category}:urgent"].append((r.day, r.cnt, r.is_reescalation))
    stored = {r.theme_key: r for r in Context(spark, folder).alert_snapshot.collect()}
    expected = {}
    for key in fires.keys() | stored.keys():
        mine, old = sorted(fires[key]), stored.get(key)
        expected[key] = (len(mine), sum(again for *_, again in mine),
                         old.first_alerted_at.date() if old else mine[0][0],
                         mine[-1][0] if mine else old.last_alerted_at.date(), mine[-1][1] if mine else old.last_count)
    assert {r.theme_key: tuple(r)[1:] for r in batch.alert_history(spark, folder).collect()} == expected


def _records(spark, folder):
    c = Context(spark, folder)
    rows = c.canonical_mail().select("record_id", "source_adapter", "occurred_at").union(
        c.canonical_calls().select("record_id", "source_adapter", "occurred_at")).collect()
    ruled = {r.record_id: r.category for f in (batch.keyword_candidates, batch.call_keyword_candidates) for r in f(spark, folder).collect()}
    return rows, ruled


def test_silent_records_by_week(spark, folder):
    rows, ruled = _records(spark, folder)
    hit = {r.record_id for r in batch.keyword_hits(spark, folder).collect()}
    total, without, silent = Counter(), Counter(), Counter()
    for r in rows:
        day = r.occurred_at and datetime.combine(r.occurred_at.date(), datetime.min.time())
        key = r.source_adapter, day and day - timedelta(days=day.weekday())
        total[key] += 1
        without[key] += r.record_id not in ruled
        silent[key] += r.record_id not in hit
    found = {(r.source_name, r.week_start): r for r in batch.records_without_candidates(spark, folder).collect()}
    assert {k: (r.records, r.without_candidate) for k, r in found.items()} == {k: (n, without[k]) for k, n in total.items()}
    assert all(r.without_hit <= r.without_candidate for r in found.values())
    assert all(r.without_hit == silent[k] for k, r in found.items() if k[0] == "inbox_mail")


def test_agreement_counts_records_with_a_readable_first_reply(spark, folder):
    rows, ruled = _records(spark, folder)
    first = {}
    for r in sorted(Context(spark, folder).scorer_replies.collect(), key=lambda r: (r.scored_at, r.reply_id)):
        first.setdefault(r.record_id, r.response)
    by_rules, by_scorer, by_both = Counter(), Counter(), Counter()
    for record in {r.record_id for r in rows} & first.keys():
        try:
            items = json.loads(first[record] or "")["pain_points"]
            assert isinstance(items, list)
        except (ValueError, TypeError, KeyError, AssertionError):
            continue
        scored = {i.get("category") if isinstance(i, dict) else None for i in items}
        by_scorer.update(scored)
        if record in ruled:
            by_rules[ruled[record]] += 1
            by_both[ruled[record]] += ruled[record] in scored
    found = {r.category: tuple(r)[1:] for r in batch.analyzer_agreement(spark, folder).collect()}
    assert found == {c: (by_rules[c], by_scorer[c], by_both[c]) for c in by_rules.keys() | by_scorer.keys()}


def test_a_run_on_scorer_replies_takes_those_to_new_records(spark, data_root):
    ctx = Context(spark, f"{data_root}/sf0.001")
    store, t = Store.fresh(spark, "scorer"), ctx.default_run_micros
    summary = jobs.frequent_run(ctx, store, t, jobs.by_replies).first()
    new = {r.record_id for r in store.read("records").collect()}
    expected = {r.candidate_id for r in ctx.candidates().collect() if r.record_id in new}
    assert {r.candidate_id for r in store.read("candidates").collect()} == expected
    assert (summary.new_records, summary.new_candidates) == (len(new), len(expected)) and summary.fired_alerts > 0
    again = jobs.frequent_run(ctx, store, t + 1, jobs.by_replies).first()
    assert (again.new_records, again.new_candidates, again.fired_alerts) == (0, 0, 0)


def test_each_grouper_batch_has_its_own_ranks(spark, folder):
    active = {r.category for r in batch.active_alert_categories(spark, folder).collect()} - {None}
    quotes = defaultdict(list)
    for r in sorted(batch.theme_evidence_topk(spark, folder).collect(), key=lambda r: r["rank"]):
        quotes[r.batch_id, r.theme_seq].append((r.snippet, r.author_role, r.channel))
    expected, groups = {}, defaultdict(list)
    for r in batch.grouper_theme_summary(spark, folder).collect():
        score = r.max_severity * 2 + r["count"] + themes.TREND_BONUS.get(r.trend, 0)
        groups[r.batch_id, "escalated" if r.category in active else "trend"].append((-score, r.theme_seq))
    for (batch_id, section), members in groups.items():
        for rank, (_, seq) in enumerate(sorted(members), 1):
            expected[batch_id, seq] = section, rank, quotes[batch_id, seq] if section == "trend" else []
    found = jobs.grouper_digest_job(spark, folder).collect()
    assert {(r.batch_id, r.theme_seq): (r.section, r.section_rank, [tuple(e) for e in r.evidence]) for r in found} == expected
    assert len(found) == len(expected)


def test_unreadable_deliveries_spoil_no_others(spark):
    """The deliveries are made up for the test."""
    good = {"message_id": "m-1", "to": "a@b.example", "received_at": "2031-02-03T04:05:06Z", "body": "x", "more": [1]}
    payloads = [json.dumps([good, 5, None, {"to": "nobody"}, good | {"message_id": "m-2", "received_at": "12:30"}]),
                json.dumps([good])[:-3], "", "null", json.dumps(good), "[]", json.dumps([good]) + " []", None]
    rows = [(i, "inbox_mail", datetime(2031, 3, 1), p) for i, p in enumerate(payloads)] + [(99, "web_forms", datetime(2031, 3, 1), "[{}]")]
    table = spark.createDataFrame(rows, "export_id long, source_name string, delivered_at timestamp, payload string")
    found = exports.delivered_rows(table, "inbox_mail").collect()
    assert [(r.message_id, r.to_address, r.received_at, r.subject, r.ingested_at) for r in found] == [
        ("m-1", "a@b.example", datetime(2031, 2, 3, 4, 5, 6), None, datetime(2031, 3, 1)),
        ("m-2", "a@b.example", None, None, datetime(2031, 3, 1))]
    bad = {(r.export_id, r.pos) for r in exports.unreadable(table, "inbox_mail").collect()}
    assert bad == {(0, 1), (0, 2), (0, 3), (1, None), (2, None), (3, None), (4, None), (6, None), (7, None)}


def test_deliveries_are_ingested_like_the_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = {r.record_id: r.asDict() for r in jobs.export_ingest_job(spark, folder).collect()}
    tables = {r.record_id: r.asDict() for f in (jobs.mail_ingest_job, jobs.call_ingest_job) for r in f(spark, folder).collect()}
    assert found and sum(tables.get(k) == r for k, r in found.items()) > 0.9 * len(found)


def test_a_poll_reads_deliveries_that_are_parsed_already(spark, data_root, monkeypatch):
    plan = lambda table: table._jdf.queryExecution().executedPlan().toString()
    ctx, plans = DeliveredContext(spark, f"{data_root}/sf0.001"), []

    def seen(ctx, *given, poll=jobs.poll):
        plans.extend(plan(table) for table in (ctx.inbox_mail, ctx.call_transcripts))
        return poll(ctx, *given)

    monkeypatch.setattr(jobs, "poll", seen)
    assert jobs.export_ingest(ctx, Store.fresh(spark, "test-exports"), ctx.default_run_micros).count() > 0
    assert len(plans) == 2 and all("InMemoryTableScan" in p for p in plans)
    assert "InMemoryTableScan" not in plan(ctx.inbox_mail)  # nothing is kept after the run
