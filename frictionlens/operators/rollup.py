"""Category roll-up and the urgent / trend decision.

Every roll-up here is a mergeable aggregate (count, max, any, min), so Spark
combines on the map side and the shuffle carries one row per category and task:
a category holding a third of all signals costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Urgency rules: a single high-severity grade, an attrition cue, or a spreading
# cluster of at least moderately severe signals.
URGENT_SEVERITY = 4
SPREAD_COUNT = 4
SPREAD_SEVERITY = 3

ACUTE_REASON = "high-severity signal (someone may step back/leave)"
DEFAULT_REASON = "crossed the urgent threshold"


def category_rollup(candidates: DataFrame) -> DataFrame:
    """Per category: cnt, max grades, any attrition cue and first-seen time."""
    return candidates.groupBy("category").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.max("severity").alias("max_severity"),
        F.max("urgency").alias("max_urgency"),
        F.bool_or("acute").alias("any_acute"),
        F.min("created_at").alias("first_seen"),
    )


def spreading(cnt: Column, max_sev: Column) -> Column:
    return (cnt >= SPREAD_COUNT) & (max_sev >= SPREAD_SEVERITY)


def tier(cnt: Column, max_sev: Column, any_acute: Column) -> Column:
    """'urgent' or 'trend'; urgency grades never decide the tier."""
    urgent = (max_sev >= URGENT_SEVERITY) | F.coalesce(any_acute, F.lit(False)) | spreading(cnt, max_sev)
    return F.when(urgent, F.lit("urgent")).otherwise(F.lit("trend"))


def reason(cnt: Column, max_sev: Column, any_acute: Column) -> Column:
    """Why a category is urgent: severity part and spread part joined by '; '."""
    first = (F.when(F.coalesce(any_acute, F.lit(False)), F.lit(ACUTE_REASON))
             .when(max_sev >= URGENT_SEVERITY,
                   F.concat(F.lit("high-severity grade ("), max_sev.cast("string"), F.lit("/5)"))))
    second = F.when(spreading(cnt, max_sev),
                    F.concat(F.lit("fast-spreading — "), cnt.cast("string"),
                             F.lit(" leaders/ambassadors raised it this cycle")))
    text = F.concat_ws("; ", first, second)
    return F.when(text == "", F.lit(DEFAULT_REASON)).otherwise(text)


def with_labels(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``label`` (configured label, else the category) and ``_issue`` (configured issue text)."""
    config = categories.select("category", F.col("label").alias("_label"), F.col("issue_text").alias("_issue"))
    return (df.join(config, "category", "left")
            .withColumn("label", F.coalesce(F.col("_label"), F.col("category")))
            .drop("_label"))


def tier_decision(candidates: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category: label, cnt, max severity, any acute, tier and reason (null for trend)."""
    r = category_rollup(candidates)
    t = tier(F.col("cnt"), F.col("max_severity"), F.col("any_acute"))
    why = reason(F.col("cnt"), F.col("max_severity"), F.col("any_acute"))
    return (with_labels(r, categories)
            .select("category", "label", "cnt", "max_severity", "any_acute", t.alias("tier"),
                    F.when(t == "urgent", why).alias("reason")))


def daily_rollup(candidates: DataFrame) -> DataFrame:
    """Per category and UTC day: new candidates, max severity and any acute of that day."""
    return (candidates.groupBy("category", F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("new_cnt"), F.max("severity").alias("day_max_severity"),
                 F.bool_or("acute").alias("day_any_acute")))


def cumulative_by_day(candidates: DataFrame) -> DataFrame:
    """Running totals a cumulative roll-up sees at each daily run.

    The window runs over the daily pre-aggregate (one row per category and day),
    so its partitions are bounded by the number of days, not by the data.
    """
    from pyspark.sql.window import Window
    w = Window.partitionBy("category").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    d = daily_rollup(candidates)
    return d.select("category", "day", "new_cnt",
                    F.sum("new_cnt").over(w).alias("cum_cnt"),
                    F.max("day_max_severity").over(w).alias("cum_max_severity"),
                    F.max("day_any_acute").over(w).alias("cum_any_acute"))
