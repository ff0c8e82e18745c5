"""Themes: category themes, grouper themes, lineage, trend, ranking and the digest.

A theme groups candidates that describe the same recurring problem.  Without an
external grouper there is one theme per category; an external grouper returns
JSON ``{"themes": [...]}`` naming its member candidate ids.  Members stay rows
(``theme_lineage``) - only bounded top-k quote arrays are ever nested - so a
theme with millions of members never becomes one giant array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from frictionlens.functions.replies import reply_items
from frictionlens.operators import alerts, rollup
from frictionlens.sources.joins import written

WEEKLY = ":weekly"
TREND_BONUS = {"rising": 2.0, "new": 1.5, "steady": 0.0, "cooling": -1.0}
# How each trend reads in the digest.
TREND_DISPLAY = {"rising": "UP rising", "steady": "-- steady", "new": "* new", "cooling": "v cooling"}
DIGEST_QUOTES = 2
THEME_QUOTES = 2
SECTION_TREND = "trend"
SECTION_ESCALATED = "escalated"


def weekly_key(category: Column) -> Column:
    return F.concat(category, F.lit(WEEKLY))


def trend_label(count: Column, prior: Column) -> Column:
    """new when there is no prior count, else rising / cooling / steady."""
    return (F.when(prior == 0, F.lit("new")).when(count > prior, F.lit("rising"))
            .when(count < prior, F.lit("cooling")).otherwise(F.lit("steady")))


def score(max_severity: Column, count: Column, trend: Column) -> Column:
    """Blend of severity, reach and trend used to rank themes."""
    bonus = F.lit(0.0)
    for name, value in TREND_BONUS.items():
        bonus = F.when(trend == name, F.lit(value)).otherwise(bonus)
    return (max_severity * 2 + count).cast("double") + bonus


def trend_display(trend: Column) -> Column:
    out = trend
    for name, text in TREND_DISPLAY.items():
        out = F.when(trend == name, F.lit(text)).otherwise(out)
    return out


# ------------------------------------------------------------ category themes

def theme_summary(candidates: DataFrame, categories: DataFrame) -> DataFrame:
    """One theme per category with label, issue, count, highest grades, first-seen time."""
    r = rollup.with_labels(rollup.category_rollup(candidates), categories)
    return r.select(weekly_key(F.col("category")).alias("theme_key"), "category", "label",
                    F.coalesce(F.col("_issue"), F.col("label")).alias("underlying_issue"),
                    F.col("cnt").alias("count"), "max_severity", "max_urgency",
                    F.col("any_acute").alias("acute"), "first_seen")


def prior_week_counts(history: DataFrame) -> DataFrame:
    """Counts of the newest stored week, one row per category."""
    h = history.select("week_start", "category", "count").distinct()
    last = h.agg(F.max("week_start").alias("week_start"))
    return h.join(last, "week_start", "left_semi").select("category", F.col("count").alias("prior"))


def trend_vs_prior(summary: DataFrame, history: DataFrame) -> DataFrame:
    """Each theme against the last stored weekly snapshot (0 when the category is absent)."""
    prior = prior_week_counts(history).withColumnRenamed("category", "_pc").withColumnRenamed("prior", "_prior")
    j = summary.join(prior, F.col("category").eqNullSafe(F.col("_pc")), "left")
    return (j.withColumn("prior", F.coalesce(F.col("_prior"), F.lit(0)).cast("bigint")).drop("_pc", "_prior")
            .withColumn("trend", trend_label(F.col("count"), F.col("prior"))))


def ranked(themes: DataFrame) -> DataFrame:
    """Add score and 1-based rank (score desc, first_seen, category).

    Input has one row per theme, so the single ordered window is tiny.
    """
    s = themes.withColumn("score", score(F.col("max_severity"), F.col("count"), F.col("trend")))
    w = Window.orderBy(F.col("score").desc(), F.col("first_seen").asc(), F.col("category").asc())
    return s.withColumn("rank", F.row_number().over(w).cast("int"))


def theme_ranking(candidates: DataFrame, categories: DataFrame, history: DataFrame) -> DataFrame:
    return ranked(trend_vs_prior(theme_summary(candidates, categories), history))


def in_sections(themes: DataFrame, state: DataFrame) -> DataFrame:
    """Adds section and tier: escalated where the category has an active alert, else trend."""
    active = alerts.active_categories(state).withColumn("_esc", F.lit(True))
    j = themes.join(active, "category", "left")
    esc = F.coalesce(F.col("_esc"), F.lit(False))
    return (j.withColumn("section", F.when(esc, F.lit(SECTION_ESCALATED)).otherwise(F.lit(SECTION_TREND)))
            .withColumn("tier", F.when(esc, F.lit("urgent")).otherwise(F.lit("trend"))).drop("_esc"))


def with_sections(ranking: DataFrame, state: DataFrame) -> DataFrame:
    """Ranked themes with their section and the rank within it, as a table of one row per theme."""
    w = Window.partitionBy("section").orderBy("rank")
    return written(in_sections(ranking, state).withColumn("section_rank", F.row_number().over(w).cast("int")), "sections")


def weekly_trend(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Candidates per category and ISO week (Monday 00:00 UTC), with the trend against the week before."""
    weekly = (candidates.groupBy("category", F.date_trunc("week", "created_at").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("category").orderBy("week_start")
    prev_week = F.col("week_start") - F.expr("INTERVAL 7 DAYS")
    lagged = (weekly.withColumn("_pw", F.lag("week_start").over(w))
              .withColumn("_pc", F.lag("count").over(w))
              .withColumn("_prev", prev_week))
    own = F.when(F.col("_pw") == F.col("_prev"), F.col("_pc"))
    h = history.select(F.col("week_start").alias("_hw"), F.col("category").alias("_hc"),
                       F.col("count").alias("_hn")).distinct()
    j = lagged.join(h, (F.col("_hw") == F.col("_prev")) & F.col("_hc").eqNullSafe(F.col("category")), "left")
    prior = F.coalesce(own, F.col("_hn"), F.lit(0)).cast("bigint")
    return j.select("category", "week_start", "count", prior.alias("prior")) \
        .withColumn("trend", trend_label(F.col("count"), F.col("prior")))


# ------------------------------------------------------------- grouper themes

GROUPER_THEME = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("underlying_issue", T.StringType()),
    T.StructField("candidate_ids", T.ArrayType(T.StringType())),
    T.StructField("trend", T.StringType()),
])


def grouper_themes(replies: DataFrame) -> DataFrame:
    """One row per theme of every readable grouper reply, with ``theme_seq``."""
    parsed = reply_items(F.col("response"), "themes", GROUPER_THEME)
    return (replies.select("batch_id", "run_at", parsed.alias("themes"))
            .filter(F.col("themes").isNotNull())
            .select("batch_id", "run_at", F.posexplode("themes").alias("theme_seq", "t"))
            .select("batch_id", "run_at", F.col("theme_seq").cast("int").alias("theme_seq"),
                    F.col("t.label").alias("theme_label"), F.col("t.category").alias("category"),
                    F.col("t.underlying_issue").alias("theme_issue"), F.col("t.trend").alias("theme_trend"),
                    F.col("t.candidate_ids").alias("candidate_ids")))


def member_ids(themes: DataFrame) -> DataFrame:
    """Every listed member id with its position (repeats kept)."""
    return themes.select("batch_id", "run_at", "theme_seq", "category", "theme_label", "theme_issue",
                         "theme_trend", F.posexplode("candidate_ids").alias("pos", "candidate_id")) \
        .withColumn("pos", F.col("pos").cast("int"))


def theme_members(themes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Members resolved against the stored candidates; unknown ids drop out, repeats stay."""
    cand = candidates.select("candidate_id", "record_id", "severity", "urgency", "acute",
                             "evidence_snippet", "created_at")
    return member_ids(themes).join(cand, "candidate_id", "inner")


def grouper_theme_summary(members: DataFrame, categories: DataFrame) -> DataFrame:
    """Per grouper theme with a known member: count, highest grades, any acute, label/issue/trend defaults."""
    agg = (members.groupBy("batch_id", "run_at", "theme_seq", "category", "theme_label", "theme_issue", "theme_trend")
           .agg(F.count(F.lit(1)).alias("count"), F.max("severity").alias("max_severity"),
                F.max("urgency").alias("max_urgency"), F.bool_or("acute").alias("acute")))
    config = categories.select(F.col("category").alias("_cc"), F.col("label").alias("_cl"))
    j = agg.join(config, F.col("_cc") == F.col("category"), "left")
    return j.select("batch_id", "run_at", "theme_seq", weekly_key(F.col("category")).alias("theme_key"),
                    "category",
                    F.coalesce("theme_label", "_cl", "category").alias("label"), "count",
                    F.coalesce("theme_issue", F.lit("")).alias("underlying_issue"),
                    "max_severity", "max_urgency", "acute",
                    F.coalesce("theme_trend", F.lit("steady")).alias("trend"))


def lineage(members: DataFrame, metadata) -> DataFrame:
    """One row per theme member with quote and source record metadata."""
    meta = metadata(members.select("record_id"))
    return (members.join(meta, "record_id", "left")
            .select("batch_id", "theme_seq", "pos", weekly_key(F.col("category")).alias("theme_key"),
                    "candidate_id", "record_id", F.col("evidence_snippet").alias("snippet"),
                    F.coalesce("channel", F.lit("?")).alias("channel"),
                    F.coalesce("author_role", F.lit("unknown")).alias("author_role"),
                    "severity", "acute"))


def theme_order() -> list[Column]:
    """Theme quotes: attrition first, then severity, then member position."""
    return [F.col("acute").desc(), F.col("severity").desc(), F.col("pos").asc()]


def theme_evidence_topk(members: DataFrame, metadata, k: int = THEME_QUOTES) -> DataFrame:
    """The k strongest quotes per grouper theme (attrition first, then severity)."""
    w = Window.partitionBy("batch_id", "theme_seq").orderBy(*theme_order())
    top = written(members.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k), "theme-quotes")
    meta = metadata(top.select("record_id"))
    return (top.join(meta, "record_id", "left")
            .select("batch_id", "theme_seq", "rank", "candidate_id",
                    F.col("evidence_snippet").alias("snippet"),
                    F.coalesce("channel", F.lit("?")).alias("channel"),
                    F.coalesce("author_role", F.lit("unknown")).alias("author_role")))


def upsert_last_wins(summary: DataFrame) -> DataFrame:
    """Stored theme table: per theme_key the last write wins.

    Writes happen by run_at, then batch_id, and within a batch by score desc,
    then theme_seq; the winner is the greatest of that write order, found with
    a grouped ``max`` over a struct (partial aggregation, no window sort).
    """
    s = summary.withColumn("score", score(F.col("max_severity"), F.col("count"), F.col("trend")))
    payload = ["batch_id", "theme_seq", "category", "label", "count", "underlying_issue",
               "max_severity", "max_urgency", "acute", "trend", "score", "run_at"]
    order = F.struct(F.col("run_at"), F.col("batch_id"), (-F.col("score")).alias("_neg"), F.col("theme_seq"),
                     *[F.col(c).alias(f"_{c}") for c in payload])
    best = s.groupBy("theme_key").agg(F.max(order).alias("_w"))
    return best.select("_w._batch_id", "_w._theme_seq", "theme_key",
                       *[F.col(f"_w._{c}").alias(c) for c in payload[2:-1]],
                       F.col("_w._run_at").alias("updated_at")) \
        .withColumnRenamed("_batch_id", "batch_id").withColumnRenamed("_theme_seq", "theme_seq")


def cascade_delete(evidence: DataFrame, deleted: DataFrame) -> DataFrame:
    """Evidence rows whose theme survives a delete of the ``deleted`` theme keys."""
    gone = deleted.select(F.col("theme_key").alias("_gone")).distinct()
    return evidence.join(gone, F.col("theme_key").eqNullSafe(F.col("_gone")), "left_anti")


def digest_header(registry: DataFrame, summary: DataFrame, window: str) -> DataFrame:
    """One row: window label, polled source names in registry order, signal total, theme count.

    Both inputs are reduced in one global aggregate over their union, so no
    cartesian product of one-row frames is needed.
    """
    src_type = "struct<source_ord:int,source_name:string>"
    enabled = registry.filter(F.coalesce(F.col("enabled"), F.lit(False))).select(
        F.struct(F.col("source_ord").cast("int").alias("source_ord"), "source_name").alias("_s"),
        F.lit(None).cast("bigint").alias("_c"), F.lit(0).alias("_t"))
    counts = summary.select(F.lit(None).cast(src_type).alias("_s"), F.col("count").cast("bigint").alias("_c"),
                            F.lit(1).alias("_t"))
    u = enabled.unionByName(counts)
    names = F.transform(F.array_sort(F.collect_list("_s")), lambda s: s["source_name"])
    return u.agg(F.lit(window).alias("window"), F.array_join(names, ", ").alias("sources"),
                 F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("signal_total"),
                 F.coalesce(F.sum(F.col("_t")), F.lit(0)).cast("bigint").alias("n_themes"))


def with_alert_tier(themes: DataFrame, state: DataFrame) -> DataFrame:
    """tier 'urgent' when the theme's category has an active urgent alert, else 'trend'."""
    active = (state.filter(F.col("status") == "active")
              .select(F.col("theme_key").alias("_ak")).withColumn("_hot", F.lit(True)))
    j = themes.join(active, alerts.urgent_key(F.col("category")) == F.col("_ak"), "left")
    return j.withColumn("tier", F.when(F.coalesce("_hot", F.lit(False)), F.lit("urgent"))
                        .otherwise(F.lit("trend"))).drop("_ak", "_hot")


# -------------------------------------------------------------------- digest

def digest_order_keys() -> list[Column]:
    """Digest quotes: attrition first, then severity, then candidate order."""
    return [F.col("acute").desc(), F.col("severity").desc(), F.col("created_at").asc(),
            F.col("candidate_id").asc()]
EVIDENCE_TYPE = "array<struct<snippet:string,author_role:string,channel:string>>"


def digest_rows(sections: DataFrame, candidates: DataFrame, metadata) -> DataFrame:
    """Digest body: trend themes with two quotes each, then escalated themes (no quotes)."""
    trend_themes = sections.filter(F.col("section") == SECTION_TREND).select("category")
    top = alerts.top_evidence(candidates, trend_themes, DIGEST_QUOTES, digest_order_keys(), ["category"])
    top = written(top, "digest-quotes")
    meta = metadata(top.select("record_id"))
    quotes = (top.join(meta, "record_id", "left")
              .groupBy("category")
              .agg(F.array_sort(F.collect_list(F.struct(
                  "pos", F.col("evidence_snippet").alias("snippet"),
                  F.coalesce("author_role", F.lit("unknown")).alias("author_role"),
                  F.coalesce("channel", F.lit("?")).alias("channel")))).alias("_q")))
    ev = F.transform(F.col("_q"), lambda q: F.struct(q["snippet"].alias("snippet"),
                                                     q["author_role"].alias("author_role"),
                                                     q["channel"].alias("channel")))
    j = sections.join(quotes, sections["category"].eqNullSafe(quotes["category"]), "left").drop(quotes["category"])
    empty = F.array().cast(EVIDENCE_TYPE)
    return j.select("section", "section_rank", "label", "trend", trend_display(F.col("trend")).alias("trend_display"),
                    F.col("count").alias("reach"), "max_severity", "underlying_issue",
                    F.when(F.col("section") == SECTION_TREND, F.coalesce(ev, empty)).otherwise(empty)
                    .alias("evidence"))


def digest_order(df: DataFrame) -> DataFrame:
    """Trend rows first, then escalated, each by section rank."""
    return df.orderBy(F.when(F.col("section") == SECTION_TREND, 0).otherwise(1), "section_rank")


def batch_sections(summary: DataFrame, state: DataFrame) -> DataFrame:
    """Themes of each grouper batch with score, section and the rank within batch and section."""
    scored = summary.withColumn("score", score(F.col("max_severity"), F.col("count"), F.col("trend")))
    w = Window.partitionBy("batch_id", "section").orderBy(F.col("score").desc(), "theme_seq")
    return in_sections(scored, state).withColumn("section_rank", F.row_number().over(w).cast("int"))


def batch_digests(sections: DataFrame, members: DataFrame, metadata) -> DataFrame:
    """Digest body of each grouper batch: one row per theme, trend themes with their strongest quotes."""
    quotes = (theme_evidence_topk(members, metadata).groupBy("batch_id", "theme_seq")
              .agg(F.array_sort(F.collect_list(F.struct("rank", "snippet", "author_role", "channel"))).alias("_q")))
    shown = F.transform("_q", lambda q: F.struct(q["snippet"].alias("snippet"), q["author_role"].alias("author_role"),
                                                 q["channel"].alias("channel")))
    evidence = F.when(F.col("section") == SECTION_TREND, shown)
    return (sections.join(quotes, ["batch_id", "theme_seq"], "left")
            .select("batch_id", "theme_seq", "run_at", "section", "section_rank", "label", "trend",
                    trend_display(F.col("trend")).alias("trend_display"), F.col("count").alias("reach"), "max_severity",
                    "underlying_issue", F.coalesce(evidence, F.array().cast(EVIDENCE_TYPE)).alias("evidence")))
