"""Runs that repeat, follow each other closely, or find nothing."""

import pytest
from pyspark.sql import functions as F

from frictionlens.functions.replies import reply_items
from frictionlens.operators import extract, themes
from frictionlens.plans import batch, jobs
from frictionlens.plans.context import Context
from frictionlens.plans.store import Store


@pytest.fixture()
def ctx(spark, data_root):
    return Context(spark, f"{data_root}/sf0.001")


def test_two_ingest_jobs_of_one_run_keep_both_cursors(spark, ctx):
    store, t = Store.fresh(spark, "cursors"), ctx.default_run_micros
    cursors = lambda: {r.source_name: r.watermark for r in store.latest("cursors").collect()}
    jobs.mail_ingest(ctx, store, t)
    mail = cursors()["inbox_mail"]
    jobs.call_ingest(ctx, store, t)
    assert cursors()["inbox_mail"] == mail
    newest = store.read("records").filter("source_adapter = 'call_transcripts'").agg(F.max("occurred_at")).first()[0]
    assert cursors()["call_transcripts"] == newest


def test_an_empty_rerun_replaces_the_rows(spark):
    store = Store.fresh(spark, "empty")
    rows = spark.createDataFrame([(1,)], "n int")
    store.write_run("t", rows, "a")
    store.write_run("t", rows.limit(0), "a")
    assert store.run_rows("t", "a").count() == 0
    assert store.latest("t").columns == ["n"]


def test_a_run_right_after_another_fires_nothing(spark, ctx):
    store, t = Store.fresh(spark, "twice"), ctx.default_run_micros
    assert jobs.triage(ctx, store, t, ctx.candidates()).count() > 0
    assert jobs.triage(ctx, store, t + 400_000, ctx.candidates()).count() == 0


def test_a_stop_before_the_alerts_are_stored_fires_them_later(spark, ctx):
    store, t = Store.fresh(spark, "stopped"), ctx.default_run_micros
    fired = jobs.triage(ctx, store, t, ctx.candidates()).count()
    half = Store.fresh(spark, "half")
    half.write_run("alert_state", store.latest("alert_state"), store.runs("alert_state")[0])
    assert jobs.triage(ctx, half, t + 1, ctx.candidates()).count() == fired


def test_other_read_errors_are_not_taken_for_an_empty_table(spark):
    store = Store.fresh(spark, "broken")
    assert store.read("t") is None
    for n, run in ((1, "run_id=a"), (2, "other=b")):
        spark.range(n).write.parquet(f"{store.path('t')}/{run}")
    with pytest.raises(Exception):
        store.read("t").count()


def test_trend_themes_come_first_in_the_digest(ctx, spark, data_root):
    for rows in (batch.digest_report(spark, f"{data_root}/sf0.01").collect(), jobs.weekly_digest_job(spark, f"{data_root}/sf0.01").collect()):
        order = [(r.section != themes.SECTION_TREND, r.section_rank) for r in rows]
        assert order == sorted(order) and len({s for s, _ in order}) == 2


@pytest.mark.parametrize(("response", "items"), [
    ('{"pain_points": [{"category": "a"}, 5, {"category": "b"}]}', ["a", None, "b"]),
    ('{"pain_points": []}', []),
    (' \n{"pain_points": [{"category": "a"}]} ', ["a"]),
    ('{"pain_points": [{"category": "a"}]} {"x": 1}', None),
    ('{"pain_points": []}, {"x": 1}', None),
    ('{"pain_points": []}]}', None),
    ('{"pain_points": {"category": "a"}}', None),
    ('{"pain_points": [', None), ("null", None), ("", None), (None, None), ("[1]", None), ("{}", None),
])
def test_replies_are_read_item_by_item(spark, response, items):
    frame = spark.createDataFrame([(response,)], "response string")
    found = frame.select(reply_items(F.col("response"), "pain_points", extract.PAIN_POINT)).first()[0]
    assert (found and [i and i.category for i in found]) == items
