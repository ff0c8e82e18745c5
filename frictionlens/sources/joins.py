"""Steps that several operators share: one row per key, and small results that are computed once."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frictionlens.session import checkpoint_root


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` as a table in the shared checkpoint folder.

    No later step computes them again, a lost executor doesn't lose them, and the planner knows their
    size, so it broadcasts them only where they are small.
    """
    path = f"{checkpoint_root(df.sparkSession)}/frictionlens/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def first_by(df: DataFrame, key: str | list[str], order: list[str], payload: list[str],
             extra: dict | None = None) -> DataFrame:
    """Keep one row per ``key``: the smallest by ``order`` (nulls first), as columns ``key + order + payload``.

    ``extra`` maps names to aggregate columns (for example a row count) that are
    computed in the same grouping and appended.

    Rows still tied after ``order`` are settled by the payload columns with
    filled values before nulls, so the most complete copy wins.  Written as a
    grouped ``min`` over a struct so the work is a partial (map-side)
    aggregation followed by one shuffle on the key - no window sort of whole
    partitions, and a hot key is reduced on the map side first.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in payload if c not in order and c not in keys]
    parts = [F.col(c) for c in order]
    for c in rest:
        parts += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c)]
    best = F.min(F.struct(*parts)).alias("_best")
    extra = dict(extra or {})
    out = df.groupBy(*keys).agg(best, *[agg.alias(name) for name, agg in extra.items()])
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest], *extra)
