"""Data checks: value domains, dangling references, repeated keys, privacy.

Every check is one aggregation pass producing counts; results come out in long
format (one row per rule) so new rules add rows, not columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Roles a record may carry.
ROLES = ("branch_leader", "brand_ambassador", "unknown")
# Column names that would mean message or transcript text reached a stored table.
TEXT_COLUMNS = ("subject", "body", "content", "transcript_excerpt", "response")


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _long(df: DataFrame, rules: dict[str, Column], name: str = "rule", value: str = "violations") -> DataFrame:
    """One-row aggregate of ``rules`` turned into rows (name, value)."""
    agg = df.agg(*[_count_if(cond).alias(f"_r{i}") for i, cond in enumerate(rules.values())])
    pairs = [F.struct(F.lit(r).alias(name), F.coalesce(F.col(f"_r{i}"), F.lit(0)).cast("bigint").alias(value))
             for i, r in enumerate(rules)]
    return agg.select(F.inline(F.array(*pairs)))


def _bad_grade(g: Column) -> Column:
    return g.isNull() | (g < 1) | (g > 5) | (g != F.floor(g))


def domain_checks(records: DataFrame, raw_candidates: DataFrame, categories: DataFrame) -> DataFrame:
    """Violations of the allowed value domains by records and (unclamped) candidates."""
    rec_rules = {
        "author_role": ~F.col("author_role").isin(*ROLES) | F.col("author_role").isNull(),
        "occurred_at_null": F.col("occurred_at").isNull(),
    }
    known = categories.select(F.col("category").alias("_known")).distinct()
    cand = raw_candidates.join(known, F.col("category") == F.col("_known"), "left")
    cand_rules = {
        "category": F.col("category").isNull() | F.col("_known").isNull(),
        "severity": _bad_grade(F.col("severity")),
        "urgency": _bad_grade(F.col("urgency")),
        "issue_text_null": F.col("issue_text").isNull(),
        "snippet_null": F.col("evidence_snippet").isNull(),
        "confidence": F.col("confidence").isNull() | (F.col("confidence") < 0) | (F.col("confidence") > 1),
    }
    return _long(records, rec_rules).unionByName(_long(cand, cand_rules))


def fk_checks(record_ids: DataFrame, candidates: DataFrame, replies: DataFrame, members: DataFrame) -> DataFrame:
    """Dangling references: candidates and replies without a record, theme members without a candidate."""
    def orphans(name: str, df: DataFrame, ref: DataFrame, key: str) -> DataFrame:
        return (df.select(key).join(ref.select(key).distinct(), key, "left_anti")
                .agg(F.count(F.lit(1)).cast("bigint").alias("orphans"))
                .select(F.lit(name).alias("relation"), "orphans"))
    parts = [
        orphans("candidate.record_id", candidates, record_ids, "record_id"),
        orphans("reply.record_id", replies, record_ids, "record_id"),
        orphans("theme_member", members, candidates, "candidate_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def _row_hash(cols: list[str]) -> Column:
    """Hash of a row's values that also tells null from any value."""
    if not cols:
        return F.lit(0).cast("bigint")
    mask = F.concat_ws("", *[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return F.xxhash64(mask, *[F.col(c) for c in cols])


def pk_checks(keys: list[tuple[str, str, DataFrame, list[str]]]) -> DataFrame:
    """Repeated key values per (table, key) and how many of them conflict.

    Conflicts are found with a grouped min/max of a row hash (all columns but the
    key and the arrival time), which combines on the map side - no distinct over
    message bodies is shuffled.
    """
    parts = []
    for table, key, df, ignore in keys:
        others = [c for c in df.columns if c != key and c not in ignore]
        g = (df.select(key, _row_hash(others).alias("_h")).groupBy(key)
             .agg(F.count(F.lit(1)).alias("n"), F.min("_h").alias("lo"), F.max("_h").alias("hi")))
        parts.append(g.agg(
            _count_if(F.col("n") > 1).alias("repeated_keys"),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("extra_rows"),
            _count_if((F.col("n") > 1) & (F.col("lo") != F.col("hi"))).alias("conflicting_keys"),
        ).select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                 "repeated_keys", "extra_rows", "conflicting_keys"))
    return reduce(DataFrame.unionByName, parts)


def privacy_row(name: str, df: DataFrame) -> DataFrame:
    """Text columns present in a stored output and its longest quote."""
    n_text = sum(1 for c in df.columns if c in TEXT_COLUMNS)
    if "evidence_snippet" in df.columns:
        longest = F.max(F.length("evidence_snippet")).cast("int")
    else:
        longest = F.lit(None).cast("int")
    return df.agg(longest.alias("max_snippet_chars")).select(
        F.lit(name).alias("output"), F.lit(n_text).cast("int").alias("text_columns"), "max_snippet_chars")
