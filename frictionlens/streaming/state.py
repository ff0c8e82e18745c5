"""Keyed state carried across micro-batches: category roll-up and alert state.

State is a small table - one row per category - written as a new version per
micro-batch (``run_id`` = batch id).  A batch reads the newest version before
its own id, so a replayed batch recomputes the same version instead of
applying its rows twice, and the state survives a restart with the checkpoint.
All merges are of mergeable aggregates (count, max, any, min), so a batch is
first reduced per category on the map side; the state join then touches at
most one row per category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frictionlens.operators import alerts, rollup
from frictionlens.plans.store import Store


def version(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def merge_rollup(store: Store, name: str = "rollup_state"):
    """``on_candidates`` callback that folds a batch into the running category roll-up."""

    def merge(cands: DataFrame, batch_id: int) -> None:
        part = rollup.category_rollup(cands)
        prev = store.latest(name, before=version(batch_id))
        if prev is None:
            new = part
        else:
            both = prev.unionByName(part)
            new = both.groupBy("category").agg(
                F.sum("cnt").cast("bigint").alias("cnt"), F.max("max_severity").alias("max_severity"),
                F.max("max_urgency").alias("max_urgency"), F.bool_or("any_acute").alias("any_acute"),
                F.min("first_seen").alias("first_seen"))
        store.write_run(name, new, version(batch_id))

    return merge


def merge_alerts(store: Store, initial: DataFrame, name: str = "alert_fold"):
    """``on_candidates`` callback keeping per-category alert state and emitting fires.

    One micro-batch may hold several days; they are folded in day order per
    category with ``aggregate()`` over that batch's daily rows, starting from the
    previous state version - the same decisions as one trigger per day.
    """

    def merge(cands: DataFrame, batch_id: int) -> None:
        prev = store.latest(name, before=version(batch_id))
        start = alerts.initial_fold_state(initial) if prev is None else prev
        daily = rollup.daily_rollup(cands)
        state, fires = alerts.fold_days(start, daily)
        store.write_run(name, state, version(batch_id))
        store.write_run("stream_alerts", fires, version(batch_id))

    return merge
