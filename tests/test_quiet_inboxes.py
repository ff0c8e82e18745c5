from frictionlens.plans import batch


def test_every_consented_inbox_has_its_last_record(spark, data_root):
    folder = f"{data_root}/sf0.001"
    records = batch.canonical_mail(spark, folder).select("channel", "occurred_at").collect()
    newest = max(r.occurred_at for r in records if r.occurred_at)
    found = batch.quiet_inboxes(spark, folder).collect()
    assert sorted(r.address for r in found) == sorted(r.address for r in spark.read.parquet(f"{folder}/inbox_consent.parquet").collect())
    for row in found:
        times = [r.occurred_at for r in records if r.channel == row.address]
        last = max((t for t in times if t), default=None)
        assert (row.records, row.last_heard_at, row.quiet_days) == (len(times), last, last and (newest - last).days)
