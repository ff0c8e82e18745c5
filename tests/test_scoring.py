"""An external scorer inside the job: failures spoil nothing, are tried again, and no scored record is sent twice."""

import json

from pyspark.sql import functions as F

from frictionlens.plans import jobs
from frictionlens.plans.context import Context
from frictionlens.plans.store import Store
from tests.compare import data_dir

HOUR = 3_600_000_000


def number(record):
    return sum(map(ord, record["record_id"]))


def reply(record):
    return json.dumps({"pain_points": [{"category": "other", "evidence_snippet": record["prompt"][:30]}] * (number(record) % 3)})


def fails_now_and_then(record):
    """Every fifth record raises, every seventh gets a made-up reply that can't be read."""
    if number(record) % 5 == 0:
        raise TimeoutError("no reply")
    return "I can't help with that" if number(record) % 7 == 0 else reply(record)


def test_failures_are_set_aside_and_sent_again(spark):
    ctx, store = Context(spark, data_dir("sf0.001")), Store.fresh(spark, "scorer")
    t = ctx.default_run_micros
    found = jobs.scorer_extract(ctx, store, t, fails_now_and_then).collect()
    records = [r.asDict() for r in store.read("records").collect()]
    bad = {r["record_id"] for r in records if number(r) % 5 == 0 or number(r) % 7 == 0}
    expected = lambda rs: {f"cand:{r['record_id']}:{i}" for r in rs for i in range(number(r) % 3)}
    assert len(records) > 100 and bad and {c.candidate_id for c in found} == expected([r for r in records if r["record_id"] not in bad])
    assert {c.evidence_snippet.split(" via ")[0] for c in found} == {"SOURCE: email", "SOURCE: transcript"}
    aside = store.read("unscored")
    assert {r.record_id for r in aside.collect()} == bad and "content" not in aside.columns
    assert {r.error for r in aside.collect()} == {"TimeoutError", "unreadable"}

    sent = spark.sparkContext.accumulator(0)

    def counting(record):
        sent.add(1)
        return reply(record)

    again = jobs.scorer_extract(ctx, store, t + HOUR, counting).collect()
    assert {c.candidate_id for c in again} == expected([r for r in records if r["record_id"] in bad]) and sent.value == len(bad)
    assert jobs.scorer_extract(ctx, store, t + 2 * HOUR, counting).count() == 0 and sent.value == len(bad)
    assert store.read("records").count() == len(records)
    assert store.read("candidates").groupBy("candidate_id").count().where(F.col("count") > 1).isEmpty()
