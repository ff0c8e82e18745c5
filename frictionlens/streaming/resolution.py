"""Alerts on a stream of candidates that resolve themselves once their category has been quiet for two weeks.

Each category's state says when it last had a candidate, so its alert is due to resolve on a known day. Every batch
looks at all categories, with or without new candidates, and resolves what came due up to its newest day. State is
one row per category, kept as a version per micro-batch: a batch that runs again starts from the same version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frictionlens.operators import alerts, rollup
from frictionlens.plans.store import Store
from frictionlens.streaming import ingest
from frictionlens.streaming.state import version

QUIET_DAYS = 14
STATE, CHANGES, SNAPSHOT = "resolution_state", "alert_changes", "alert_snapshot"
NO_CHANGES = "array<struct<day:date,change:string,cnt:bigint>>"
# What is known of a category: its candidates so far, its alert, and the day of its last sign of life.
FIELDS = {"cnt": "bigint", "max_severity": "int", "any_acute": "boolean", "active": "boolean", "last_count": "bigint", "last_severity": "int",
          "first_alerted_at": "timestamp", "last_alerted_at": "timestamp", "heard": "date"}


def initial_state(snapshot: DataFrame) -> DataFrame:
    """State before the first candidate, from an alert state table; only keys of urgent alerts belong to a category."""
    urgent = snapshot.filter(F.col("theme_key").endswith(alerts.URGENT_SUFFIX))
    known = {"cnt": F.lit(0), "any_acute": F.lit(False), "active": F.col("status") == "active", "heard": F.to_date("last_alerted_at"), "max_severity": F.lit(None)}
    category = F.expr(f"left(theme_key, length(theme_key) - {len(alerts.URGENT_SUFFIX)})")
    return urgent.select(category.alias("category"), *[known.get(name, F.col(name)).cast(kind).alias(name) for name, kind in FIELDS.items()])


def _state(**fields: Column) -> Column:
    return F.struct(*[fields[name].cast(kind).alias(name) for name, kind in (FIELDS | {"changes": NO_CHANGES}).items()])


def _with(state: Column, **changed: Column) -> Column:
    return _state(**{name: changed.get(name, state[name]) for name in [*FIELDS, "changes"]})


def _added(state: Column, when: Column, day: Column, change: Column) -> Column:
    row = F.struct(day.alias("day"), change.alias("change"), state["cnt"].alias("cnt"))
    return F.when(when, F.concat(state["changes"], F.array(row).cast(NO_CHANGES))).otherwise(state["changes"])


def _resolved(state: Column, before: Column) -> Column:
    """``state`` after its alert, if it came due before that day, was resolved."""
    due = F.date_add(state["heard"], QUIET_DAYS)
    lapsed = F.coalesce(state["active"] & (due < before), F.lit(False))
    return _with(state, active=state["active"] & ~lapsed, changes=_added(state, lapsed, due, F.lit("resolved")))


def _heard(state: Column, day: Column) -> Column:
    """``state`` after a day with candidates, whose alert may fire."""
    state = _with(state, cnt=state["cnt"] + day["new_cnt"], max_severity=F.greatest(state["max_severity"], day["day_max_severity"]),
                  any_acute=state["any_acute"] | F.coalesce(day["day_any_acute"], F.lit(False)), heard=day["day"])
    urgent = rollup.tier(state["cnt"], state["max_severity"], state["any_acute"]) == "urgent"
    fires = F.coalesce(urgent & (~state["active"] | (state["cnt"] - state["last_count"] >= alerts.REFIRE_DELTA)), F.lit(False))
    now, then = day["day"].cast("timestamp"), lambda new, old: F.when(fires, new).otherwise(state[old])
    return _with(state, active=state["active"] | fires, last_count=then(state["cnt"], "last_count"), last_severity=then(state["max_severity"], "last_severity"),
                 first_alerted_at=then(F.coalesce(state["first_alerted_at"], now), "first_alerted_at"), last_alerted_at=then(now, "last_alerted_at"),
                 changes=_added(state, fires, day["day"], F.when(state["active"], F.lit("re-escalated")).otherwise(F.lit("fired"))))


def follow(start: DataFrame, candidates: DataFrame) -> DataFrame:
    """State per category, with its ``changes``, after the days of ``candidates``.

    Days are grouped before they are put in order, so a category's array holds a row per day, however many candidates it has.
    """
    daily = rollup.daily_rollup(candidates)
    newest = daily.agg(F.max("day")).first()[0]
    day = F.struct("day", "new_cnt", "day_max_severity", "day_any_acute")
    days = daily.groupBy(F.col("category").alias("named")).agg(F.array_sort(F.collect_list(day)).alias("days"))
    both = start.join(days, F.col("category").eqNullSafe(F.col("named")), "full")
    fresh = {"cnt": F.lit(0), "any_acute": F.lit(False), "active": F.lit(False)}
    first = _state(changes=F.array(), **{name: F.coalesce(name, fresh[name]) if name in fresh else F.col(name) for name in FIELDS})
    # Each step is an element of its own, since a step's expression would otherwise be copied into the next one.
    steps = F.flatten(F.transform(F.coalesce("days", F.array().cast(days.schema["days"].dataType)), lambda d: F.array(
        F.struct(F.lit(False).alias("heard"), d.alias("on")), F.struct(F.lit(True).alias("heard"), d.alias("on")))))
    moved = F.aggregate(steps, first, lambda state, s: F.when(s["heard"], _heard(state, s["on"])).otherwise(_resolved(state, s["on"]["day"])))
    after = both.select(F.coalesce("category", "named").alias("category"), F.explode(F.array(moved)).alias("state"))
    return after.select("category", _resolved(F.col("state"), F.date_add(F.lit(newest).cast("date"), 1)).alias("state")).select("category", "state.*")


def follow_alerts(store: Store, snapshot: DataFrame):
    """``on_candidates`` callback that keeps the state and lists what fired and what was resolved."""

    def handle(candidates: DataFrame, batch_id: int) -> None:
        before = store.latest(STATE, before=version(batch_id))
        start = initial_state(snapshot) if before is None else before.drop("changes")
        store.write_run(STATE, follow(start, candidates), version(batch_id))

    return handle


def snapshot_of(state: DataFrame, initial: DataFrame) -> DataFrame:
    """The alert state table: every alert that ever fired, as active or resolved, and the other rows of ``initial``."""
    status = F.when(F.col("active"), F.lit("active")).otherwise(F.lit("resolved"))
    own = state.filter(F.col("last_alerted_at").isNotNull()).select(
        alerts.urgent_key(F.col("category")).alias("theme_key"), F.lit("urgent").alias("tier"), status.alias("status"),
        "last_count", "last_severity", "first_alerted_at", "last_alerted_at")
    return own.unionByName(initial.filter(~F.col("theme_key").endswith(alerts.URGENT_SUFFIX)).select(*own.columns))


def stream_alert_resolution(spark: SparkSession, landing: str, snapshot: DataFrame, store: Store, checkpoint: str, max_files: int = 1) -> DataFrame:
    """Each firing, re-escalation and resolution; the store's newest ``alert_snapshot`` is the state that they leave."""
    ingest.stream_replies(spark, landing, store, checkpoint, follow_alerts(store, snapshot), max_files)
    states = store.read(STATE)
    if states is None:
        return spark.createDataFrame([], "category string, day date, change string, cnt bigint")
    store.write_run(SNAPSHOT, snapshot_of(store.latest(STATE), snapshot), store.runs(STATE)[-1])
    return states.select("category", F.inline("changes"))
