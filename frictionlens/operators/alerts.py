"""Alert decisions, alert state, evidence and the urgent alert report.

An urgent category fires unless an *active* alert for it exists and the
category has grown by fewer than ``REFIRE_DELTA`` signals since that alert.
State changes only when an alert fires.  Worse severity alone never re-fires.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from frictionlens.operators import rollup
from frictionlens.sources.joins import written

# Ends the key of a category's urgent alert.
URGENT_SUFFIX = ":urgent"
REFIRE_DELTA = 3
ALERT_QUOTES = 4
RETENTION_TAG = "[RETENTION RISK]"
PLAIN_TAG = "-"
REESCALATION_HEADLINE = "RE-ESCALATION (materially grown)"
URGENT_HEADLINE = "URGENT — same-day escalation"
SUMMARY_PREFIX = ("A cluster of branch leaders / brand ambassadors are voicing the same "
                  "unresolved friction around ")


def urgent_key(category: Column) -> Column:
    return F.concat(category, F.lit(URGENT_SUFFIX))


def key_category(theme_key: Column) -> Column:
    """Category part of a theme key: the text before the first ':'."""
    return F.substring_index(theme_key, ":", 1)


def active_alerts(state: DataFrame) -> DataFrame:
    return state.filter(F.col("status") == "active").select("theme_key", F.col("last_count"))


def active_categories(state: DataFrame) -> DataFrame:
    """Distinct categories with an active alert."""
    return state.filter(F.col("status") == "active").select(key_category(F.col("theme_key")).alias("category")).distinct()


def fired_alerts(candidates: DataFrame, state: DataFrame) -> DataFrame:
    """Urgent categories that fire now, with re-escalation flag and prior count.

    A table with one row per category at most, so that what builds on it doesn't roll the candidates up again.
    """
    r = rollup.category_rollup(candidates)
    urgent = (r.filter(rollup.tier(F.col("cnt"), F.col("max_severity"), F.col("any_acute")) == "urgent")
              .withColumn("theme_key", urgent_key(F.col("category"))))
    joined = urgent.join(active_alerts(state), "theme_key", "left")
    fires = F.col("last_count").isNull() | (F.col("cnt") - F.col("last_count") >= REFIRE_DELTA)
    fired = joined.filter(fires).select(
        "theme_key", "category", "cnt", "max_severity", "any_acute", F.col("last_count").isNotNull().alias("is_reescalation"),
        F.col("last_count").alias("prior_count"), "max_urgency", "first_seen")
    return written(fired, "fired-alerts")


def upsert_state(state: DataFrame, fired: DataFrame, run_time) -> DataFrame:
    """Alert state after a run at ``run_time``: fired keys become active with their new count."""
    t = F.lit(run_time).cast("timestamp")
    return _with_fired(state, fired.select("theme_key", "cnt", "max_severity", t.alias("first"), t.alias("last")))


def state_after(state: DataFrame, fires: DataFrame) -> DataFrame:
    """Alert state after daily runs that started from ``state`` and fired ``fires`` (category, day, cnt, max_severity)."""
    last = F.max(F.struct("day", "cnt", "max_severity"))
    fired = fires.groupBy("category").agg(F.min("day").alias("first"), last.alias("_last"))
    return _with_fired(state, fired.select(
        urgent_key(F.col("category")).alias("theme_key"), "_last.cnt", "_last.max_severity",
        F.col("first").cast("timestamp").alias("first"), F.col("_last.day").cast("timestamp").alias("last")))


def _with_fired(state: DataFrame, fired: DataFrame) -> DataFrame:
    """``state`` with the keys of ``fired`` (theme_key, cnt, max_severity, first and last fire time) active."""
    new = fired.select("theme_key", F.col("cnt").alias("_cnt"), F.col("max_severity").alias("_sev"),
                       F.col("first").alias("_first"), F.col("last").alias("_last"), F.lit(True).alias("_fired"))
    j = state.join(new, "theme_key", "full")
    hit = F.coalesce(F.col("_fired"), F.lit(False))
    return j.select(
        "theme_key",
        F.when(hit, F.lit("urgent")).otherwise(F.col("tier")).alias("tier"),
        F.when(hit, F.lit("active")).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.col("_cnt")).otherwise(F.col("last_count")).cast("bigint").alias("last_count"),
        F.when(hit, F.col("_sev")).otherwise(F.col("last_severity")).cast("int").alias("last_severity"),
        F.coalesce("first_alerted_at", "_first").alias("first_alerted_at"),
        F.when(hit, F.col("_last")).otherwise(F.col("last_alerted_at")).alias("last_alerted_at"),
    )


def top_evidence(candidates: DataFrame, groups: DataFrame, k: int, order: list[Column],
                 by: list[str]) -> DataFrame:
    """Top ``k`` candidates per group (``by``) in ``order``; only groups listed in ``groups``.

    ``row_number() <= k`` lets the planner insert a partial WindowGroupLimit
    before the shuffle, so each map task sends at most k rows per group - a
    category with millions of signals still moves only k rows.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    keys = groups.select(*[F.col(c).alias(f"_g_{c}") for c in by]).distinct()
    match = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in by])
    pool = candidates.join(keys, match, "left_semi")
    return pool.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= k)


def alert_order() -> list[Column]:
    """Alert quotes: severity first, then attrition, then candidate order."""
    return [F.col("severity").desc(), F.col("acute").desc(), F.col("created_at").asc(),
            F.col("candidate_id").asc()]


def alert_evidence(candidates: DataFrame, fired: DataFrame, metadata) -> DataFrame:
    """Four strongest quotes per fired category with record metadata and the left-out count.

    ``metadata`` maps a DataFrame of record_ids to their canonical records; it is
    only asked for the few winning records (semi-join reduction).
    """
    top = written(top_evidence(candidates, fired, ALERT_QUOTES, alert_order(), ["category"]), "alert-quotes")
    meta = metadata(top.select("record_id"))
    cnt = fired.select(F.col("category").alias("_fc"), "cnt")
    return (top.join(meta, "record_id", "left").join(cnt, F.col("category").eqNullSafe(F.col("_fc")))
            .select("category", F.col("pos").cast("int").alias("pos"), "candidate_id", "record_id",
                    "severity", "acute", "evidence_snippet",
                    F.coalesce("channel", F.lit("?")).alias("channel"),
                    F.coalesce("author_role", F.lit("unknown")).alias("author_role"),
                    F.coalesce("source_type", F.lit("?")).alias("source_type"),
                    F.greatest(F.col("cnt") - ALERT_QUOTES, F.lit(0)).cast("bigint").alias("more_signals")))


def alert_report(candidates: DataFrame, fired: DataFrame, categories: DataFrame, metadata) -> DataFrame:
    """One urgent alert row per category of ``fired``: headline, reason, tagged quotes, review flag."""
    ev = alert_evidence(candidates, fired, metadata)
    quotes = (ev.groupBy(F.col("category").alias("_qc")).agg(
        F.array_sort(F.collect_list(F.struct(
            "pos", "evidence_snippet", "channel", "author_role",
            F.when(F.col("acute"), F.lit(RETENTION_TAG)).otherwise(F.lit(PLAIN_TAG)).alias("tag")))).alias("_ev"),
        F.max("more_signals").alias("more_signals")))
    evidence = F.transform(F.col("_ev"), lambda e: F.struct(
        e["evidence_snippet"].alias("evidence_snippet"), e["channel"].alias("channel"),
        e["author_role"].alias("author_role"), e["tag"].alias("tag")))
    labelled = rollup.with_labels(fired, categories)
    why = rollup.reason(F.col("cnt"), F.col("max_severity"), F.col("any_acute"))
    return (labelled.join(quotes, F.col("category").eqNullSafe(F.col("_qc")), "left")
            .select("theme_key", "category", "label", "cnt", "max_severity", "any_acute",
                    why.alias("reason"), "is_reescalation",
                    F.when(F.col("is_reescalation"), F.lit(REESCALATION_HEADLINE))
                    .otherwise(F.lit(URGENT_HEADLINE)).alias("headline"),
                    F.concat(F.lit(SUMMARY_PREFIX), F.lower(F.col("label")), F.lit(".")).alias("summary"),
                    F.coalesce(evidence, F.array().cast(
                        "array<struct<evidence_snippet:string,channel:string,author_role:string,tag:string>>"))
                    .alias("evidence"),
                    F.coalesce(F.col("more_signals"),
                               F.greatest(F.col("cnt") - ALERT_QUOTES, F.lit(0))).cast("bigint").alias("more_signals"),
                    F.lit(True).alias("review_required")))


def initial_fold_state(state: DataFrame) -> DataFrame:
    """Fold state from an alert state table: per category active flag and last fired count.

    Only urgent keys (``<category>:urgent``) carry alert state for a category.
    """
    urgent_rows = state.filter(F.col("theme_key").endswith(":urgent"))
    return urgent_rows.select(F.regexp_extract("theme_key", r"^(.*):urgent$", 1).alias("category"),
                        (F.col("status") == "active").alias("active"),
                        F.col("last_count").cast("bigint").alias("last"),
                        F.lit(0).cast("bigint").alias("cnt"), F.lit(None).cast("int").alias("max_severity"),
                        F.lit(False).alias("any_acute"))


def fold_days(start: DataFrame, daily: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply daily triage runs in day order per category, starting from ``start``.

    ``start``: category, active, last, cnt, max_severity, any_acute (running totals so far).
    ``daily``: category, day, new_cnt, day_max_severity, day_any_acute.
    Returns (new state with the same columns, fires: category, day, cnt, max_severity, is_reescalation).

    The fire / suppress decision depends on the count of the last *fired*
    alert, so it is sequential; each category's days are folded with
    ``aggregate()`` over an array bounded by the number of days, never by the
    number of signals (the days are pre-aggregated on the map side).
    """
    day_t = F.struct(F.col("day"), F.col("new_cnt").cast("bigint").alias("n"),
                     F.col("day_max_severity").cast("int").alias("sev"),
                     F.col("day_any_acute").alias("acute"))
    per_cat = daily.groupBy("category").agg(F.array_sort(F.collect_list(day_t)).alias("days"))
    s = start.select(F.col("category").alias("_sc"), F.col("active").alias("_active"), F.col("last").alias("_last"),
                     F.col("cnt").alias("_cnt"), F.col("max_severity").alias("_sev"),
                     F.col("any_acute").alias("_acute"))
    j = per_cat.join(s, per_cat["category"].eqNullSafe(s["_sc"]), "full")
    days = F.coalesce(F.col("days"), F.filter(F.array(day_t_null()), lambda x: F.lit(False)))

    def fire_row(day, cnt, sev, reesc):
        return F.struct(day.alias("day"), cnt.alias("cnt"), sev.alias("max_severity"), reesc.alias("is_reescalation"))

    empty = F.filter(F.array(fire_row(F.lit(None).cast("date"), F.lit(0).cast("bigint"),
                                      F.lit(None).cast("int"), F.lit(False))), lambda x: F.lit(False))
    init = F.struct(F.coalesce(F.col("_active"), F.lit(False)).alias("active"),
                    F.col("_last").cast("bigint").alias("last"),
                    F.coalesce(F.col("_cnt"), F.lit(0)).cast("bigint").alias("cnt"),
                    F.col("_sev").cast("int").alias("max_severity"),
                    F.coalesce(F.col("_acute"), F.lit(False)).alias("any_acute"),
                    empty.alias("fires"))

    def step(acc, d):
        cnt = acc["cnt"] + d["n"]
        sev = F.greatest(acc["max_severity"], d["sev"])
        acute = acc["any_acute"] | F.coalesce(d["acute"], F.lit(False))
        urgent = rollup.tier(cnt, sev, acute) == "urgent"
        fire = urgent & (~acc["active"] | (cnt - acc["last"] >= REFIRE_DELTA))
        fires = F.when(fire, F.concat(acc["fires"], F.array(fire_row(d["day"], cnt, sev, acc["active"])))) \
            .otherwise(acc["fires"])
        return F.struct((acc["active"] | fire).alias("active"),
                        F.when(fire, cnt).otherwise(acc["last"]).alias("last"),
                        cnt.alias("cnt"), sev.alias("max_severity"), acute.alias("any_acute"),
                        fires.alias("fires"))

    folded = j.select(F.coalesce(F.col("category"), F.col("_sc")).alias("category"),
                      F.aggregate(days, init, step).alias("_f"))
    state = folded.select("category", F.col("_f.active").alias("active"), F.col("_f.last").alias("last"),
                          F.col("_f.cnt").alias("cnt"), F.col("_f.max_severity").alias("max_severity"),
                          F.col("_f.any_acute").alias("any_acute"))
    fires = folded.select("category", F.inline("_f.fires"))
    return state, fires


def day_t_null():
    return F.struct(F.lit(None).cast("date").alias("day"), F.lit(0).cast("bigint").alias("n"),
                    F.lit(None).cast("int").alias("sev"), F.lit(False).alias("acute"))


def replay(candidates: DataFrame, state: DataFrame) -> DataFrame:
    """Every alert that fires when triage runs once per UTC day over the candidate history."""
    _, fires = fold_days(initial_fold_state(state), rollup.daily_rollup(candidates))
    return fires.select("category", "day", F.col("cnt").cast("bigint").alias("cnt"),
                        F.col("max_severity").cast("int").alias("max_severity"), "is_reescalation")


def history(candidates: DataFrame, state: DataFrame) -> DataFrame:
    """Per alert: how often it fired and re-escalated, and when it first and last fired.

    Alerts of ``state`` that never fire again keep their stored dates and count.
    """
    fired = (replay(candidates, state).groupBy(urgent_key(F.col("category")).alias("_key"))
             .agg(F.count(F.lit(1)).alias("_n"), F.count_if("is_reescalation").alias("_re"),
                  F.min("day").alias("_first"), F.max(F.struct("day", "cnt")).alias("_last")))
    j = state.join(fired, F.col("theme_key").eqNullSafe(F.col("_key")), "full")
    return j.select(F.coalesce("theme_key", "_key").alias("theme_key"),
                    F.coalesce("_n", F.lit(0)).alias("firings"), F.coalesce("_re", F.lit(0)).alias("reescalations"),
                    F.coalesce(F.to_date("first_alerted_at"), "_first").alias("first_alerted"),
                    F.coalesce("_last.day", F.to_date("last_alerted_at")).alias("last_alerted"),
                    F.coalesce("_last.cnt", F.col("last_count").cast("bigint")).alias("last_count"))
