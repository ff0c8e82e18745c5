"""Named read-only plans over one input folder.

Each function takes ``(spark, folder)`` - ``folder`` holds the raw tables as
``<name>.parquet`` - and returns a lazy DataFrame.  Nothing here writes; the
jobs that write records, candidates, alerts and themes live in ``jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frictionlens.operators import alerts, extract, rollup, themes, usage
from frictionlens.plans import scoring
from frictionlens.plans.context import Context
from frictionlens.sources import calls, mail, registry
from frictionlens.sources.registry import RECORD_COLUMNS

DEFAULT_WINDOW = "last 7 days"

# ------------------------------------------------------------------ sources


def canonical_mail(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return c.canonical_mail().select("record_id", "channel", "source_ref", "author_role", "occurred_at", "content")


def canonical_calls(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return c.canonical_calls().select("record_id", "channel", "source_ref", "author_role", "occurred_at",
                                      "meeting_type", "content")


def mail_consent_gate(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return mail.consent_audit(c.inbox_mail, c.inbox_consent)


def quiet_inboxes(spark: SparkSession, folder: str) -> DataFrame:
    """When each consented inbox was last heard from, to find branches that have gone quiet.

    ``quiet_days`` counts whole days up to the newest record of any inbox.
    """
    c = Context(spark, folder)
    heard = (c.canonical_mail().groupBy("channel")
             .agg(F.count(F.lit(1)).alias("records"), F.max("occurred_at").alias("last_heard_at"))
             .withColumn("newest", F.max("last_heard_at").over(Window.partitionBy())))  # one row per inbox
    micros = F.unix_micros("newest") - F.unix_micros("last_heard_at")
    return (c.inbox_consent.select("address").join(heard, F.col("address") == F.col("channel"), "left")
            .select("address", F.coalesce("records", F.lit(0)).alias("records"), "last_heard_at",
                    F.floor(micros / (86_400 * 1_000_000)).alias("quiet_days")))


def call_targeting_gate(spark: SparkSession, folder: str) -> DataFrame:
    return calls.targeting_audit(Context(spark, folder).call_transcripts)


def active_sources(spark: SparkSession, folder: str) -> DataFrame:
    return registry.active_sources(Context(spark, folder).source_registry)


def cursor_read(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return registry.cursor_table(c.source_registry, c.cursor_snapshot)


def polled_records(c: Context) -> DataFrame:
    """New accepted mail and call records of one run (content included)."""
    cur = c.cursor_snapshot
    m = registry.new_mail(c.inbox_mail, c.inbox_consent, registry.cursor_micros(cur, mail.SOURCE_NAME))
    k = registry.new_calls(c.call_transcripts, registry.cursor_micros(cur, calls.SOURCE_NAME))
    cols = RECORD_COLUMNS + ["content"]
    return m.select(*cols).unionByName(k.select(*cols))


def cursor_advance(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return registry.advance(c.cursor_snapshot, polled_records(c).select("source_adapter", "occurred_at"))


def union_records_by_source(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return registry.records_per_source(c.source_registry, polled_records(c).select("source_adapter"))


def lexicon_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per lexicon row: the records it hits and the candidates that depend on it, to prune the lexicon."""
    c = Context(spark, folder)
    cols = [*usage.RECORD, "content"]
    records = c.canonical_mail().select(*cols).unionByName(c.canonical_calls().select(*cols))
    return usage.lexicon_usage(records, c.lexicon_terms, c.lexicon)


def late_rows_missed(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return registry.late_rows(c.canonical_mail(), c.cursor_snapshot)


def first_wins_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return mail.first_wins(Context(spark, folder).inbox_mail)


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming canonical mail minus the records a store holding earlier runs already has."""
    c = Context(spark, folder)
    wm = registry.micros_literal(registry.cursor_micros(c.cursor_snapshot, mail.SOURCE_NAME))
    incoming = c.canonical_mail().select("record_id", "occurred_at")
    stored = incoming.filter(F.col("occurred_at") <= wm).select("record_id")
    return incoming.join(stored, "record_id", "left_anti")


# --------------------------------------------------------------- keyword path


def _mail_records(c: Context) -> DataFrame:
    return c.canonical_mail().select("record_id", "content")


def keyword_hits(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return extract.keyword_hits(_mail_records(c), c.lexicon)


def acute_flag(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return extract.acute_flags(_mail_records(c), c.lexicon)


def best_category(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return extract.best_category(_mail_records(c), c.lexicon).select("record_id", "category", "hits", "acute")


def sentences(spark: SparkSession, folder: str) -> DataFrame:
    from frictionlens.functions.text import sentences as split_sentences
    c = Context(spark, folder)
    return (_mail_records(c).select("record_id", F.posexplode(split_sentences(F.col("content"))).alias("pos", "sentence"))
            .select("record_id", (F.col("pos") + 1).cast("int").alias("pos"), "sentence"))


def evidence_quote(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    kept = extract.best_category(_mail_records(c), c.lexicon, ["record_id", "content"])
    return extract.with_quote(kept, c.lexicon).select("record_id", "evidence_snippet")


def keyword_candidates(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    out = extract.keyword_candidates(_mail_records(c), c.lexicon, c.categories)
    return out.select(*extract.CANDIDATE_COLUMNS)


def call_keyword_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword candidates of every targeted call transcript (all times, no cursor).

    Calls go through the same lexicon rules as mail: most distinct phrase hits
    wins, corroborated by a second hit or an attrition cue.
    """
    c = Context(spark, folder)
    records = c.canonical_calls().select("record_id", "content")
    return extract.keyword_candidates(records, c.lexicon, c.categories).select(*extract.CANDIDATE_COLUMNS)


def _all_records(c: Context) -> DataFrame:
    cols = ["record_id", "source_adapter", "occurred_at", "content"]
    return c.canonical_mail().select(*cols).unionByName(c.canonical_calls().select(*cols))


def records_without_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and week, the records in which the keyword rules found nothing, to tune the lexicon."""
    c = Context(spark, folder)
    return extract.silent_records(_all_records(c), c.lexicon)


def analyzer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, how far the keyword rules and the external scorer agree, to choose between them."""
    c = Context(spark, folder)
    return extract.agreement(_all_records(c), c.lexicon, c.scorer_replies)


def analyzer_input(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    r = c.canonical_mail()
    return r.select("record_id", scoring.prompt().alias("prompt"))


# ------------------------------------------------------------ structured path


def clamp_grades(spark: SparkSession, folder: str) -> DataFrame:
    return (extract.structured_extract(Context(spark, folder).scorer_replies)
            .select("reply_id", "pos", "severity", "urgency"))


def structured_extract(spark: SparkSession, folder: str) -> DataFrame:
    return extract.structured_extract(Context(spark, folder).scorer_replies)


def scorer_reply_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return extract.quarantined(Context(spark, folder).scorer_replies)


def stored_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates of each record's first scorer reply (what the extraction job stores)."""
    return Context(spark, folder).candidates()


def analyzer_batch_input(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of scoring, the candidate lines an external grouper receives.

    Lines go in candidate order (created_at, candidate_id).  The text is built in
    two levels so that no task sorts a whole day: first each minute's lines are
    sorted and joined (minutes never interleave in created_at, so minute chunks
    keep the order), then a day joins its at most 1,440 minute chunks in minute
    order.  The final text of a day is one value by definition.
    """
    cands = Context(spark, folder).candidates()
    acute = F.when(F.col("acute"), F.lit("True")).when(~F.col("acute"), F.lit("False")).otherwise(F.lit(""))
    line = F.concat(F.lit("- id="), F.coalesce("candidate_id", F.lit("")),
                    F.lit(" category="), F.coalesce("category", F.lit("")),
                    F.lit(" severity="), F.coalesce(F.col("severity").cast("string"), F.lit("")),
                    F.lit(" acute="), acute,
                    F.lit(" :: "), F.coalesce("issue_text", F.lit("")),
                    F.lit(' ("'), F.coalesce("evidence_snippet", F.lit("")), F.lit('")'))
    per_minute = (cands.select(F.to_date("created_at").alias("day"),
                               F.date_trunc("minute", "created_at").alias("minute"),
                               F.struct("created_at", "candidate_id", line.alias("line")).alias("l"))
                  .groupBy("day", "minute")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.array_join(F.array_sort(F.collect_list("l"))["line"], "\n").alias("chunk")))
    per_day = (per_minute.groupBy("day")
               .agg(F.sum("n").cast("bigint").alias("n_candidates"),
                    F.array_sort(F.collect_list(F.struct("minute", "chunk"))).alias("cs")))
    return per_day.select("day", "n_candidates", F.array_join(F.col("cs.chunk"), "\n").alias("text"))


# -------------------------------------------------------------- roll-up, alerts


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.category_rollup(Context(spark, folder).candidates())


def tier_decision(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return rollup.tier_decision(c.candidates(), c.categories)


def cumulative_rollup_by_run(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.cumulative_by_day(Context(spark, folder).candidates())


def active_alert_categories(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.active_categories(Context(spark, folder).alert_snapshot)


def alert_candidates(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return (alerts.fired_alerts(c.candidates(), c.alert_snapshot)
            .select("theme_key", "category", "cnt", "max_severity", "any_acute", "is_reescalation", "prior_count"))


def alert_state_upsert(spark: SparkSession, folder: str, run_micros: int | None = None) -> DataFrame:
    c = Context(spark, folder)
    t = run_micros if run_micros is not None else c.default_run_micros
    fired = alerts.fired_alerts(c.candidates(), c.alert_snapshot)
    return alerts.upsert_state(c.alert_snapshot, fired, registry.micros_literal(t))


def alert_evidence_topk(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    cands = c.candidates()
    return alerts.alert_evidence(cands, alerts.fired_alerts(cands, c.alert_snapshot), c.metadata)


def urgent_alert_report(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    cands = c.candidates()
    return alerts.alert_report(cands, alerts.fired_alerts(cands, c.alert_snapshot), c.categories, c.metadata)


def alert_replay(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return alerts.replay(c.candidates(), c.alert_snapshot)


def alert_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each alert first and last fired over daily triage runs, and how often it re-escalated."""
    c = Context(spark, folder)
    return alerts.history(c.candidates(), c.alert_snapshot)


# ------------------------------------------------------------------- themes


def theme_summary(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return themes.theme_summary(c.candidates(), c.categories)


def weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return themes.weekly_trend(c.candidates(), c.theme_history)


def trend_vs_prior(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    t = themes.trend_vs_prior(themes.theme_summary(c.candidates(), c.categories), c.theme_history)
    return t.select("category", "count", "prior", "trend")


def _ranking(c: Context) -> DataFrame:
    return themes.theme_ranking(c.candidates(), c.categories, c.theme_history)


def theme_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return _ranking(Context(spark, folder)).select("category", "label", "count", "max_severity", "trend",
                                                   "score", "rank")


def digest_split(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return themes.with_sections(_ranking(c), c.alert_snapshot).select("category", "rank", "section", "tier",
                                                                      "section_rank")


def ranked_themes(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    s = themes.with_sections(_ranking(c), c.alert_snapshot)
    return s.select("rank", "label", "tier", "count", "max_severity", "trend", "acute",
                    F.col("count").alias("evidence_count"))


def digest_header(spark: SparkSession, folder: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    c = Context(spark, folder)
    return themes.digest_header(c.source_registry, themes.theme_summary(c.candidates(), c.categories), window)


def digest_report(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    sections = themes.with_sections(_ranking(c), c.alert_snapshot)
    return themes.digest_order(themes.digest_rows(sections, c.candidates(), c.metadata))


def _grouper_members(c: Context) -> DataFrame:
    return themes.theme_members(themes.grouper_themes(c.grouper_replies), c.candidates())


def structured_themes(spark: SparkSession, folder: str) -> DataFrame:
    m = _grouper_members(Context(spark, folder))
    return m.select("batch_id", "theme_seq", "pos", "candidate_id", "category")


def grouper_theme_summary(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return themes.grouper_theme_summary(_grouper_members(c), c.categories).drop("run_at")


def signal_total(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    s = themes.grouper_theme_summary(_grouper_members(c), c.categories)
    return s.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_themes"), F.sum("count").cast("bigint")
                                     .alias("signal_total"))


def theme_member_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates one grouper batch puts into more than one theme, with those themes.

    Such a candidate is counted once per theme in theme counts and signal totals;
    this report shows where that happens.  One row per batch and candidate with
    its distinct theme positions and their categories, both in theme order.
    Grouping is per (batch, candidate), so a list holds at most one batch's
    themes.
    """
    m = _grouper_members(Context(spark, folder))
    per = (m.select("batch_id", "candidate_id", F.struct("theme_seq", "category").alias("t")).distinct()
           .groupBy("batch_id", "candidate_id")
           .agg(F.count(F.lit(1)).alias("n_themes"), F.array_sort(F.collect_list("t")).alias("ts")))
    return (per.filter(F.col("n_themes") > 1)
            .select("batch_id", "candidate_id", "n_themes", F.col("ts.theme_seq").alias("theme_seqs"),
                    F.col("ts.category").alias("categories")))


def theme_lineage(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return themes.lineage(_grouper_members(c), c.metadata)


def theme_evidence_topk(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return themes.theme_evidence_topk(_grouper_members(c), c.metadata)


def theme_upsert_last_wins(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return themes.upsert_last_wins(themes.grouper_theme_summary(_grouper_members(c), c.categories))


def theme_cascade_delete(spark: SparkSession, folder: str, deleted: list[str] | None = None) -> DataFrame:
    """Theme lineage without the evidence of deleted themes.

    By default the deleted themes are those whose category is not a configured
    category (for example an upper-case spelling a grouper invented).
    """
    c = Context(spark, folder)
    lin = _grouper_members(c).withColumn("theme_key", themes.weekly_key(F.col("category")))
    if deleted is None:
        known = c.categories.select(themes.weekly_key(F.col("category")).alias("theme_key"))
        doomed = lin.select("theme_key").distinct().join(known, "theme_key", "left_anti")
    else:
        doomed = spark.createDataFrame([(k,) for k in deleted], "theme_key string")
    return themes.cascade_delete(lin, doomed).select("batch_id", "theme_seq", "pos", "theme_key",
                                                     "candidate_id", "record_id")


# ------------------------------------------------------------------- checks


def domain_checks(spark: SparkSession, folder: str) -> DataFrame:
    from frictionlens.operators import quality
    c = Context(spark, folder)
    recs = c.canonical_mail().select("author_role", "occurred_at").unionByName(
        c.canonical_calls().select("author_role", "occurred_at"))
    return quality.domain_checks(recs, extract.raw_grades(c.scorer_replies), c.categories)


def fk_checks(spark: SparkSession, folder: str) -> DataFrame:
    from frictionlens.operators import quality
    c = Context(spark, folder)
    ids = c.canonical_mail().select("record_id").unionByName(c.canonical_calls().select("record_id"))
    members = themes.member_ids(themes.grouper_themes(c.grouper_replies))
    return quality.fk_checks(ids, c.candidates(), c.scorer_replies, members)


def pk_checks(spark: SparkSession, folder: str) -> DataFrame:
    from frictionlens.operators import quality
    c = Context(spark, folder)
    return quality.pk_checks([
        ("inbox_mail", "message_id", c.inbox_mail, ["ingested_at"]),
        ("call_transcripts", "id", c.call_transcripts, ["ingested_at"]),
        ("scorer_replies", "record_id", c.scorer_replies, ["scored_at"]),
        ("scorer_replies", "reply_id", c.scorer_replies, ["scored_at"]),
        ("grouper_replies", "batch_id", c.grouper_replies, []),
    ])
