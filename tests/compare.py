"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime, timezone

import duckdb

TABLES = ("inbox_mail", "call_transcripts", "scorer_replies", "grouper_replies", "lexicon_terms",
          "category_config", "source_registry", "inbox_consent", "cursor_snapshot", "alert_snapshot",
          "theme_history")


def data_dir(name: str) -> str:
    """Folder ``name`` (sf0.001, sf0.01, odd, ...) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in row) for row in df.collect()]


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    cols = ", ".join(f'"{c}"' for c in columns)
    rel = con.execute(f"SELECT {cols} FROM ({sql}) AS q")
    return [tuple(_norm(x) for x in row) for row in rel.fetchall()]


def diff(spark_df, con, sql: str, limit: int = 5) -> tuple[int, int, list, list]:
    """Rows only in Spark, only in DuckDB (counts, then a few examples of each)."""
    a = Counter(spark_rows(spark_df))
    b = Counter(duck_rows(con, sql, spark_df.columns))
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    return len(only_a), len(only_b), only_a[:limit], only_b[:limit]
