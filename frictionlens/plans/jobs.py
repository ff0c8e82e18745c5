"""Jobs that write the store: ingest, extraction, triage, theme publishing, digest.

Every job takes an input folder, a ``Store`` and a run time (microseconds since
the epoch, UTC).  Order of commits makes them restartable:

1. records and candidates are appended insert-if-absent, so a repeat adds nothing;
2. cursors are committed *after* the rows they cover are stored - a stop before
   the commit re-polls the same rows, which step 1 then drops;
3. per-run outputs (alerts, alert state, themes, digest) are snapshots keyed by
   the run id; re-running the same run replaces them instead of duplicating.

The ``*_job(spark, folder)`` functions run a job once into a fresh store below
``spark.checkpoint.dir`` and return what that run wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frictionlens.operators import alerts, extract, quality, themes
from frictionlens.plans import batch, erasure, scoring
from frictionlens.plans.context import Context, DeliveredContext
from frictionlens.plans.store import RUN, Store, run_id
from frictionlens.sources import calls, exports, mail, registry
from frictionlens.sources.joins import written
from frictionlens.sources.registry import RECORD_COLUMNS, micros_literal

CANDIDATE_TABLE_COLUMNS = extract.CANDIDATE_COLUMNS + ["created_at"]


# --------------------------------------------------------------------- cursors

def current_cursors(ctx: Context, store: Store, run: str) -> DataFrame:
    """Cursor table in force before ``run``: the store's last snapshot, else the input snapshot."""
    stored = store.latest("cursors", before=run)
    if stored is not None:
        return stored
    return ctx.cursor_snapshot.select("source_name", "watermark", "updated_at")


def commit_cursors(store: Store, cursors: DataFrame, polled: DataFrame, run: str, run_micros: int,
                   sources: list[str]) -> DataFrame:
    """Store the cursors of ``sources``; those that another job of the same run has moved stay as they are."""
    moved = registry.advance(cursors, polled.select("source_adapter", "occurred_at"))
    old = cursors.select("source_name", F.col("updated_at").alias("_u"))
    snap = (moved.join(old, "source_name", "left")
            .select("source_name", "watermark",
                    F.when(F.col("moved"), micros_literal(run_micros)).otherwise(F.col("_u")).alias("updated_at")))
    if run in store.runs("cursors"):
        mine = F.col("source_name").isin(*sources)
        done = store.run_rows("cursors", run).select(*snap.columns)
        # One row per source; taken out of Spark because the folder it is read from is replaced.
        rows = snap.filter(mine).unionByName(done.filter(~mine)).collect()
        snap = store.spark.createDataFrame(rows, snap.schema)
    store.write_run("cursors", snap, run)
    return snap


# ------------------------------------------------------------------------ poll

POLLERS = {
    mail.SOURCE_NAME: lambda ctx, consent, since: registry.new_mail(ctx.inbox_mail, consent, since),
    calls.SOURCE_NAME: lambda ctx, _, since: registry.new_calls(ctx.call_transcripts, since),
}


def poll(ctx: Context, cursors: DataFrame, sources: list[str], consent: DataFrame | None = None) -> DataFrame:
    """New accepted records (with in-flight content) of ``sources``, in the given order.

    ``consent`` is the list of inboxes whose mail may be taken, by default the given one.
    """
    consent = ctx.inbox_consent if consent is None else consent
    cols = RECORD_COLUMNS + ["content"]
    if missing := [s for s in sources if s not in POLLERS]:
        raise ValueError(f"no poller for the enabled sources {missing}")
    parts = [POLLERS[s](ctx, consent, registry.cursor_micros(cursors, s)).select(*cols) for s in sources]
    if not parts:
        return ctx.spark.createDataFrame([], ctx.canonical_mail().select(*cols).schema)
    return reduce(DataFrame.unionByName, parts)


def enabled_sources(ctx: Context) -> list[str]:
    """Enabled registry sources in source_ord order (a small config table)."""
    rows = (ctx.source_registry.filter(F.coalesce(F.col("enabled"), F.lit(False)))
            .orderBy("source_ord").select("source_name").collect())
    return [r[0] for r in rows]


def by_keywords(ctx: Context, polled: DataFrame) -> DataFrame:
    """At most one candidate per polled record, by the keyword rules."""
    cands = extract.keyword_candidates(polled.select("record_id", "content", "occurred_at"), ctx.lexicon,
                                       ctx.categories, ["record_id", "content", "occurred_at"])
    return cands.select(*extract.CANDIDATE_COLUMNS, F.col("occurred_at").alias("created_at"))


def replies_to(ctx: Context, polled: DataFrame) -> DataFrame:
    return ctx.scorer_replies.join(polled.select("record_id"), "record_id", "left_semi")


def by_replies(ctx: Context, polled: DataFrame) -> DataFrame:
    """Candidates of the external scorer's first reply to each polled record; none where it can't be read."""
    return extract.stored_candidates(replies_to(ctx, polled))


def ingest(ctx: Context, store: Store, run_micros: int, sources: list[str],
           analyzer=None) -> tuple[DataFrame, DataFrame | None]:
    """Poll ``sources``, store records (and the candidates of ``analyzer``), then commit cursors.

    ``analyzer`` is ``by_keywords`` or ``by_replies``. Returns the polled records and the candidate
    frame (None without ``analyzer``).
    The polled frame is persisted and counted once: the count bounds the keys
    of this run's inserts, and the record write, classification and cursor
    commit all read the same rows.  It is returned still persisted; the caller
    unpersists it when done.  The text itself never reaches a stored table.
    """
    run = run_id(run_micros)
    cursors = current_cursors(ctx, store, run)
    polled = poll(ctx, cursors, sources, erasure.consent_in_force(ctx.inbox_consent, store))
    polled = (polled if analyzer else polled.drop("content")).persist(StorageLevel.MEMORY_AND_DISK)
    n_polled = polled.count()
    cands = None
    store.append_new("records", polled.select(*RECORD_COLUMNS).withColumn(RUN, F.lit(run)), "record_id", RUN,
                     max_rows=n_polled)
    if analyzer:
        cands = written(analyzer(ctx, polled), "classified")
        # Only the keyword rules give at most one candidate per record.
        store.append_new("candidates", cands.withColumn(RUN, F.lit(run)), "candidate_id", RUN,
                         max_rows=n_polled if analyzer is by_keywords else None)
    if analyzer is by_replies:
        bad = extract.first_reply_quarantine(replies_to(ctx, polled)).select("reply_id", "record_id")
        store.append_new("quarantine", bad.withColumn(RUN, F.lit(run)), "reply_id", RUN, max_rows=n_polled)
    commit_cursors(store, cursors, polled, run, run_micros, sources)
    return polled, cands


def _written(store: Store, name: str, run: str, like: DataFrame) -> DataFrame:
    """Rows ``run`` wrote to ``name`` in the columns of ``like`` (empty when it wrote none)."""
    return store.run_rows(name, run, like=like).select(*like.columns)


def mail_ingest(ctx: Context, store: Store, run_micros: int) -> DataFrame:
    polled, _ = ingest(ctx, store, run_micros, [mail.SOURCE_NAME])
    polled.unpersist()
    return _written(store, "records", run_id(run_micros), polled.select(*RECORD_COLUMNS))


def call_ingest(ctx: Context, store: Store, run_micros: int) -> DataFrame:
    polled, _ = ingest(ctx, store, run_micros, [calls.SOURCE_NAME])
    polled.unpersist()
    return _written(store, "records", run_id(run_micros), polled.select(*RECORD_COLUMNS))


def export_ingest(ctx: DeliveredContext, store: Store, run_micros: int) -> DataFrame:
    """Ingest the JSON deliveries of all enabled sources; what can't be read is set aside by export and position.

    A poll reads its rows several times. The rows of the deliveries are kept on the executors' disks until the
    records are stored, so that their JSON is parsed once. Counting them first keeps reads that run side by side
    from parsing them each.
    """
    run, sources = run_id(run_micros), enabled_sources(ctx)
    if missing := [s for s in sources if s not in exports.DELIVERED]:
        raise ValueError(f"no reader for the enabled sources {missing}")
    deliveries = ctx.source_exports
    for source in sources:
        store.write_run(f"unreadable_{source}", exports.unreadable(deliveries, source), run)
    delivered = [ctx.table(source).persist(StorageLevel.DISK_ONLY) for source in sources]
    for rows in delivered:
        rows.count()
    polled, _ = ingest(ctx, store, run_micros, sources)
    for rows in (polled, *delivered):
        rows.unpersist()
    return _written(store, "records", run, polled.select(*RECORD_COLUMNS))


def keyword_extract(ctx: Context, store: Store, run_micros: int) -> DataFrame:
    polled, cands = ingest(ctx, store, run_micros, [mail.SOURCE_NAME, calls.SOURCE_NAME], by_keywords)
    polled.unpersist()
    return _written(store, "candidates", run_id(run_micros), cands.select(*extract.CANDIDATE_COLUMNS))


def scorer_extract(ctx: Context, store: Store, run_micros: int, scorer: scoring.Scorer) -> DataFrame:
    """Ingest mail and calls, send each new record to ``scorer`` and store the candidates of its replies."""
    polled, cands = ingest(ctx, store, run_micros, [mail.SOURCE_NAME, calls.SOURCE_NAME], scoring.by_scorer(store, run_micros, scorer))
    polled.unpersist()
    return _written(store, "candidates", run_id(run_micros), cands.select(*extract.CANDIDATE_COLUMNS))


# ------------------------------------------------------------ structured path

def structured_extract(ctx: Context, store: Store, run_micros: int) -> tuple[DataFrame, int]:
    """Store candidates of each record's first scorer reply; quarantine unreadable ones.

    Returns the candidates this run wrote and the number of quarantined replies.
    """
    run = run_id(run_micros)
    firsts = extract.parse_extraction(extract.first_replies(erasure.not_erased(ctx.scorer_replies, store)))
    firsts = firsts.persist(StorageLevel.MEMORY_AND_DISK)
    n_firsts = firsts.count()
    flat = extract.flatten(firsts, ["record_id", "scored_at"])
    cands = (extract.candidate_columns(flat, ["record_id", "scored_at"])
             .select(*extract.CANDIDATE_COLUMNS, F.col("scored_at").alias("created_at")))
    store.append_new("candidates", cands.withColumn(RUN, F.lit(run)), "candidate_id", RUN)
    bad = firsts.filter(~F.col("readable")).select("reply_id", "record_id")
    store.append_new("quarantine", bad.withColumn(RUN, F.lit(run)), "reply_id", RUN, max_rows=n_firsts)
    firsts.unpersist()
    n_bad = store.run_rows("quarantine", run, like=bad).count()
    return _written(store, "candidates", run, cands), n_bad


# ------------------------------------------------------------------- triage

def triage(ctx: Context, store: Store, run_micros: int, candidates: DataFrame | None = None) -> DataFrame:
    """Roll up all candidates, fire unsuppressed urgent alerts, store them and the new state."""
    run = run_id(run_micros)
    cands = candidates if candidates is not None else store.read("candidates")
    # State is written before the alerts and counts only once they are there: a stop between the
    # two neither loses an alert nor fires it again.
    state = store.latest("alert_state", before=run, along="alerts")
    if state is None:
        state = ctx.alert_snapshot
    fired = alerts.fired_alerts(cands, state)
    report = alerts.alert_report(cands, fired, ctx.categories, ctx.metadata)
    t = micros_literal(run_micros)
    report = report.withColumn("run_time", t)
    store.write_run("alert_state", alerts.upsert_state(state, fired, t), run)
    store.write_run("alerts", report, run)
    return store.run_rows("alerts", run, like=report)


# ------------------------------------------------------------------- themes

def publish_themes(ctx: Context, store: Store, run_micros: int) -> DataFrame:
    """Resolve grouper themes, write the theme snapshot and its full evidence lineage."""
    run = run_id(run_micros)
    cands = store.read("candidates")
    cands = ctx.candidates() if cands is None else cands.drop(RUN)
    members = themes.theme_members(themes.grouper_themes(ctx.grouper_replies), cands)
    members = members.persist(StorageLevel.MEMORY_AND_DISK)
    summary = themes.grouper_theme_summary(members, ctx.categories)
    stored = themes.with_alert_tier(themes.upsert_last_wins(summary), ctx.alert_snapshot)
    store.write_run("themes", stored, run)
    lineage = themes.lineage(members, ctx.metadata)
    kept = store.run_rows("themes", run, like=stored).select(F.col("theme_key").alias("_kept"))
    store.write_run("theme_evidence", lineage.join(kept, F.col("theme_key").eqNullSafe(F.col("_kept")), "left_semi"), run)
    members.unpersist()
    return store.run_rows("themes", run, like=stored)


def weekly_digest(ctx: Context, store: Store, run_micros: int, window: str) -> DataFrame:
    """Group all candidates into category themes, rank, split, store themes and publish the digest."""
    run = run_id(run_micros)
    cands = store.read("candidates")
    cands = ctx.candidates() if cands is None else cands.drop(RUN)
    cands = cands.persist(StorageLevel.MEMORY_AND_DISK)
    state = store.latest("alert_state", along="alerts")
    if state is None:
        state = ctx.alert_snapshot
    summary = written(themes.theme_summary(cands, ctx.categories), "theme-summary")
    ranking = themes.ranked(themes.trend_vs_prior(summary, ctx.theme_history))
    sections = themes.with_sections(ranking, state)
    t = micros_literal(run_micros)
    store.write_run("category_themes", sections.withColumn("updated_at", t), run)
    evidence = (cands.select("candidate_id", "record_id", "category", "evidence_snippet", "severity", "acute")
                .join(ctx.metadata(cands.select("record_id")), "record_id", "left")
                .select(themes.weekly_key(F.col("category")).alias("theme_key"), "candidate_id", "record_id",
                        F.col("evidence_snippet").alias("snippet"),
                        F.coalesce("channel", F.lit("?")).alias("channel"),
                        F.coalesce("author_role", F.lit("unknown")).alias("author_role"), "severity", "acute"))
    store.write_run("category_theme_evidence", evidence, run)
    store.write_run("digest_header", themes.digest_header(ctx.source_registry, summary, window), run)
    known = store.run_rows("category_theme_evidence", run, like=evidence).select("record_id", "channel", "author_role")
    of_quoted = lambda ids: known.join(ids.distinct(), "record_id", "left_semi").distinct()
    digest = themes.digest_rows(sections, cands, of_quoted).withColumn("run_time", t)
    store.write_run("digest", digest, run)
    cands.unpersist()
    return themes.digest_order(store.run_rows("digest", run, like=digest))


def grouper_digest(ctx: Context, store: Store, run_micros: int) -> DataFrame:
    """Rank and split the external grouper's themes batch by batch, store them and publish each batch's digest."""
    run = run_id(run_micros)
    cands = store.read("candidates")
    cands = ctx.candidates() if cands is None else cands.drop(RUN)
    state = store.latest("alert_state", along="alerts")
    if state is None:
        state = ctx.alert_snapshot
    members = themes.theme_members(themes.grouper_themes(ctx.grouper_replies), cands).persist(StorageLevel.MEMORY_AND_DISK)
    sections = themes.batch_sections(themes.grouper_theme_summary(members, ctx.categories), state)
    store.write_run("grouper_themes", sections, run)
    sections = store.run_rows("grouper_themes", run)
    store.write_run("grouper_theme_evidence", themes.lineage(members, ctx.metadata), run)
    totals = sections.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_themes"), F.sum("count").alias("signal_total"))
    store.write_run("grouper_digest_totals", totals, run)
    store.write_run("grouper_digest", themes.batch_digests(sections, members, ctx.metadata), run)
    members.unpersist()
    return store.run_rows("grouper_digest", run)


# ------------------------------------------------------------ frequent cycle

def frequent_run(ctx: Context, store: Store, run_micros: int, analyzer=by_keywords) -> DataFrame:
    """Poll enabled sources, analyze new records, triage and alert; one summary row.

    ``analyzer`` is ``by_keywords`` or ``by_replies``, which takes the external scorer's replies.
    """
    run = run_id(run_micros)
    sources = enabled_sources(ctx)
    polled, classified = ingest(ctx, store, run_micros, sources, analyzer)
    new_cands = classified.count()  # before any dedup against stored candidates
    per_source = registry.records_per_source(ctx.source_registry, polled.select("source_adapter"))
    store.write_run("run_sources", per_source, run)
    polled.unpersist()
    new_records = store.run_rows("run_sources", run).agg(F.sum("new_records")).first()[0] or 0
    cands = store.read("candidates")
    cands = ctx.spark.createDataFrame([], classified.schema) if cands is None else cands.drop(RUN)
    fired = triage(ctx, store, run_micros, cands).count()
    summary = ctx.spark.createDataFrame([(int(new_records), int(new_cands), int(fired))],
                                        "new_records bigint, new_candidates bigint, fired_alerts bigint")
    summary = summary.withColumn("run_time", micros_literal(run_micros))
    store.write_run("run_summary", summary, run)
    return store.run_rows("run_summary", run)


# ------------------------------------------------------ named one-shot runs

def _once(spark: SparkSession, folder: str, job, name: str, context=Context):
    ctx = context(spark, folder)
    store = Store.fresh(spark, name)
    return job(ctx, store, ctx.default_run_micros)


def mail_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    return _once(spark, folder, mail_ingest, "mail-ingest")


def call_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    return _once(spark, folder, call_ingest, "call-ingest")


def keyword_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    return _once(spark, folder, keyword_extract, "keyword-extract")


def structured_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    return _once(spark, folder, lambda c, s, t: structured_extract(c, s, t)[0], "structured-extract")


def triage_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    def job(ctx, store, t):
        return triage(ctx, store, t, ctx.candidates())
    return _once(spark, folder, job, "triage")


def theme_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    return _once(spark, folder, publish_themes, "theme-publish")


def weekly_digest_job(spark: SparkSession, folder: str, window: str = batch.DEFAULT_WINDOW) -> DataFrame:
    def job(ctx, store, t):
        return weekly_digest(ctx, store, t, window)
    return _once(spark, folder, job, "weekly-digest")


def frequent_run_job(spark: SparkSession, folder: str) -> DataFrame:
    return _once(spark, folder, frequent_run, "frequent-run")


def scorer_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """One frequent cycle with the external scorer as analyzer; returns the alerts it fired."""
    def job(ctx, store, t):
        frequent_run(ctx, store, t, by_replies)
        return store.run_rows("alerts", run_id(t))
    return _once(spark, folder, job, "scorer-run")


def grouper_digest_job(spark: SparkSession, folder: str) -> DataFrame:
    return _once(spark, folder, grouper_digest, "grouper-digest")


def export_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    return _once(spark, folder, export_ingest, "export-ingest", DeliveredContext)


def consent_withdrawal_job(spark: SparkSession, folder: str, addresses: tuple[str, ...] = ("feedback@members.example.org",)) -> DataFrame:
    """Store all records, candidates, alerts and themes, then erase what came from ``addresses``; returns the receipt."""
    def job(ctx, store, t):
        records = ctx.canonical_mail().select(*RECORD_COLUMNS).unionByName(ctx.canonical_calls().select(*RECORD_COLUMNS))
        store.write_run("records", records, run_id(t))
        structured_extract(ctx, store, t)
        triage(ctx, store, t, store.read("candidates").drop(RUN))
        publish_themes(ctx, store, t)
        return erasure.withdraw_consent(store, t, list(addresses))
    return _once(spark, folder, job, "consent-withdrawal")


def privacy_check(spark: SparkSession, folder: str) -> DataFrame:
    """Run the three storing jobs into a fresh store and inspect what they wrote."""
    ctx = Context(spark, folder)
    store = Store.fresh(spark, "privacy")
    t = ctx.default_run_micros
    records = {}
    for source, job in ((mail.SOURCE_NAME, mail_ingest), (calls.SOURCE_NAME, call_ingest)):
        written = job(ctx, store, t)
        records[source] = store.run_rows("records", run_id(t), like=written).filter(F.col("source_adapter") == source)
    structured_extract(ctx, store, t)
    stored_cands = store.run_rows("candidates", run_id(t), like=ctx.candidates())
    parts = [quality.privacy_row("mail_ingest_job", records[mail.SOURCE_NAME]),
             quality.privacy_row("call_ingest_job", records[calls.SOURCE_NAME]),
             quality.privacy_row("structured_extract_job", stored_cands)]
    return reduce(DataFrame.unionByName, parts)
