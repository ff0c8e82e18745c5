"""Jobs write the store idempotently: repeats add nothing, restarts lose and repeat nothing."""

from pyspark.sql import functions as F

from frictionlens.operators.quality import TEXT_COLUMNS
from frictionlens.plans import jobs
from frictionlens.plans.context import Context
from frictionlens.plans.store import RUN, Store
from tests.compare import data_dir

HOUR = 3_600_000_000


def ctx(spark):
    return Context(spark, data_dir("sf0.001"))


def test_ingest_twice_adds_nothing_and_moves_cursor(spark):
    c = ctx(spark)
    store = Store.fresh(spark, "test-ingest")
    t = c.default_run_micros
    first = jobs.mail_ingest(c, store, t).count()
    assert first > 0
    again = jobs.mail_ingest(c, store, t + HOUR).count()
    assert again == 0
    assert store.read("records").count() == first
    cur = store.latest("cursors").filter(F.col("source_name") == "inbox_mail").first()
    newest = store.read("records").agg(F.max("occurred_at")).first()[0]
    assert cur.watermark == newest


def test_restart_of_same_run_repeats_nothing(spark):
    c = ctx(spark)
    store = Store.fresh(spark, "test-restart")
    t = c.default_run_micros
    n = jobs.keyword_extract(c, store, t).count()
    records = store.read("records").count()
    # A stop after the writes but before the run finished is replayed as the same run.
    m = jobs.keyword_extract(c, store, t).count()
    assert (m, store.read("records").count(), store.read("candidates").count()) == (n, records, n)
    assert store.read("records").select("record_id").distinct().count() == records


def test_second_triage_fires_nothing_and_rerun_replaces(spark):
    c = ctx(spark)
    store = Store.fresh(spark, "test-triage")
    t = c.default_run_micros
    cands = c.candidates()
    fired = jobs.triage(c, store, t, cands).count()
    assert fired > 0
    assert jobs.triage(c, store, t, cands).count() == fired
    assert store.read("alerts").count() == fired
    assert jobs.triage(c, store, t + HOUR, cands).count() == 0


def test_frequent_run_twice(spark):
    c = ctx(spark)
    store = Store.fresh(spark, "test-frequent")
    t = c.default_run_micros
    one = jobs.frequent_run(c, store, t).first()
    assert one.new_records > 0
    two = jobs.frequent_run(c, store, t + HOUR).first()
    assert (two.new_records, two.new_candidates, two.fired_alerts) == (0, 0, 0)
    per_source = {r.source_name: r.new_records for r in store.run_rows("run_sources", sorted(store.runs("run_sources"))[0]).collect()}
    assert per_source["web_forms"] == 0 and per_source["chat"] == 0


def test_stored_tables_carry_no_text(spark):
    c = ctx(spark)
    store = Store.fresh(spark, "test-privacy")
    t = c.default_run_micros
    jobs.frequent_run(c, store, t)
    jobs.structured_extract(c, store, t + HOUR)
    jobs.weekly_digest(c, store, t + 2 * HOUR, "test window")
    for name in ["records", "candidates", "alerts", "category_theme_evidence", "digest"]:
        cols = set(store.read(name).columns)
        assert not cols & set(TEXT_COLUMNS), name
    assert store.read("candidates").agg(F.max(F.length("evidence_snippet"))).first()[0] <= 200


def test_weekly_digest_rerun_replaces(spark):
    c = ctx(spark)
    store = Store.fresh(spark, "test-digest")
    t = c.default_run_micros
    n = jobs.weekly_digest(c, store, t, "w").count()
    assert jobs.weekly_digest(c, store, t, "w").count() == n
    assert store.read("digest").count() == n
    header = store.read("digest_header").drop(RUN).first()
    assert header.sources == "call_transcripts, inbox_mail"
