"""Problem-signal extraction: keyword rules and replies of an external scorer.

Keyword path: every record is scored map-side against the compiled lexicon; the
category with most distinct phrase hits wins (ties go to the smaller configured
order), and a record yields a candidate only when the win is corroborated - two
or more hits, or one hit plus an attrition cue.  The evidence quote is computed
after that gate, so the sentence split runs on survivors only.

Structured path: an external scorer returns JSON ``{"pain_points": [...]}`` per
record.  Replies are parsed with an explicit schema (no inference), flattened
with their position, and grades are clamped to whole values 1..5.  A reply that
is not a JSON object with a ``pain_points`` array is unreadable and goes to
quarantine instead of failing the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frictionlens.functions.lexicon import Lexicon
from frictionlens.functions.replies import reply_items
from frictionlens.functions.text import FALLBACK_CHARS, QUOTE_CHARS, clamp_grade, clean_quote, sentences
from frictionlens.sources.joins import first_by

ACUTE_SUFFIX = " — person signals they may step back / leave"
ACUTE_CONFIDENCE = 0.9
PLAIN_CONFIDENCE = 0.8
DEFAULT_CONFIDENCE = 0.7
ACUTE_GRADE = 5

CANDIDATE_COLUMNS = ["candidate_id", "record_id", "category", "issue_text", "severity", "urgency",
                     "evidence_snippet", "confidence", "acute"]

# ---------------------------------------------------------------- keyword path


def lowered(records: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns and the lower-cased text as ``_low``, so that it is lower-cased once for all phrases."""
    return records.select(*keep, F.lower("content").alias("_low"))


def score(records: DataFrame, lex: Lexicon, keep: list[str]) -> DataFrame:
    """``keep`` columns with the leading ``category``, its ``hits`` and ``acute``, one row per record.

    The scores come out of a generator. The optimizer copies a plain column into every later filter
    that uses it, which would test each phrase again.
    """
    best = F.array_max(lex.hit_array(F.col("_low")))
    found = F.struct(best.alias("_best"), lex.is_acute(F.col("_low")).alias("acute"))
    return (lowered(records, keep).select(*keep, F.inline(F.array(found)))
            .select(*keep, F.col("_best.category").alias("category"), F.col("_best.hits").alias("hits"), "acute"))


def keyword_hits(records: DataFrame, lex: Lexicon) -> DataFrame:
    """One row per record and category with at least one hit."""
    return (lowered(records, ["record_id"]).select("record_id", F.inline(lex.hit_array(F.col("_low"))))
            .filter(F.col("hits") >= 1).select("record_id", "category", "hits"))


def acute_flags(records: DataFrame, lex: Lexicon) -> DataFrame:
    """One row per record: does the text carry an attrition cue."""
    return lowered(records, ["record_id"]).select("record_id", lex.is_acute(F.col("_low")).alias("acute"))


def best_category(records: DataFrame, lex: Lexicon, keep: list[str] | None = None) -> DataFrame:
    """Winning category per record after the corroboration gate (kept records only)."""
    keep = list(dict.fromkeys([*(keep or []), "record_id", "content"]))
    return score(records, lex, keep).filter(corroborated())


def is_corroborated(hits: Column, acute: Column) -> Column:
    """A record's win counts with two hits, or with one and an attrition cue."""
    return (hits >= 2) | ((hits == 1) & acute)


def corroborated() -> Column:
    return is_corroborated(F.col("hits"), F.col("acute"))


def silent_records(records: DataFrame, lex: Lexicon) -> DataFrame:
    """Per source and week: all records, those without a candidate and those without any phrase hit."""
    scored = score(records, lex, ["source_adapter", "occurred_at"]).select(
        F.col("source_adapter").alias("source_name"), F.date_trunc("week", "occurred_at").alias("week_start"),
        F.coalesce("hits", F.lit(0)).alias("hits"), "acute")
    return scored.groupBy("source_name", "week_start").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(~corroborated()).alias("without_candidate"),
        F.count_if(F.col("hits") == 0).alias("without_hit"))


def agreement(records: DataFrame, lex: Lexicon, replies: DataFrame) -> DataFrame:
    """Per category: records that the keyword rules, the external scorer and both put into it.

    Only records whose first reply can be read are compared.
    """
    read = parse_extraction(first_replies(replies)).filter("readable")
    read = read.select("record_id", F.array_distinct(F.col("items.category")).alias("scored"))
    ruled = best_category(records, lex).select("record_id", F.col("category").alias("ruled"))
    compared = records.select("record_id").join(read, "record_id").join(ruled, "record_id", "left")

    def given(category: Column, by_rules: Column, by_scorer: bool) -> Column:
        return F.struct(category.alias("category"), by_rules.alias("by_rules"), F.lit(by_scorer).alias("by_scorer"))

    same = lambda c: F.coalesce(c == F.col("ruled"), F.lit(False))
    scored = F.transform("scored", lambda c: given(c, same(c), True))
    alone = F.filter(F.array(given(F.col("ruled"), F.lit(True), False)),
                     lambda x: x["category"].isNotNull() & ~F.exists("scored", same))
    return (compared.select(F.inline(F.concat(scored, alone))).groupBy("category")
            .agg(F.count_if("by_rules").alias("keyword_records"), F.count_if("by_scorer").alias("scorer_records"),
                 F.count_if(F.col("by_rules") & F.col("by_scorer")).alias("both_records")))


def with_quote(kept: DataFrame, lex: Lexicon) -> DataFrame:
    """Add ``evidence_snippet`` to kept records (needs ``content`` and ``category``)."""
    source = lex.quote_source(sentences(F.col("content")), F.col("category"), F.col("content"), FALLBACK_CHARS)
    return kept.withColumn("evidence_snippet", clean_quote(source))


def grade(kept: DataFrame, categories: DataFrame) -> DataFrame:
    """Candidate rows: base grades and issue text of the category, raised when acute."""
    rules = categories.select("category", "base_severity", "base_urgency",
                              F.col("issue_text").alias("_issue"))
    acute = F.col("acute")
    return (kept.join(rules, "category", "left")
            .select(
                F.concat(F.lit("cand:"), F.col("record_id")).alias("candidate_id"),
                "record_id", "category",
                F.when(acute, F.concat(F.col("_issue"), F.lit(ACUTE_SUFFIX))).otherwise(F.col("_issue"))
                .alias("issue_text"),
                F.when(acute, F.lit(ACUTE_GRADE)).otherwise(clamp_grade(F.col("base_severity"))).alias("severity"),
                F.when(acute, F.lit(ACUTE_GRADE)).otherwise(clamp_grade(F.col("base_urgency"))).alias("urgency"),
                "evidence_snippet",
                F.when(acute, F.lit(ACUTE_CONFIDENCE)).otherwise(F.lit(PLAIN_CONFIDENCE)).alias("confidence"),
                "acute",
                *[c for c in kept.columns if c not in
                  {"record_id", "category", "evidence_snippet", "acute", "content", "hits"}],
            ))


def keyword_candidates(records: DataFrame, lex: Lexicon, categories: DataFrame,
                       keep: list[str] | None = None) -> DataFrame:
    """At most one graded candidate per record (columns of ``CANDIDATE_COLUMNS`` + ``keep``)."""
    kept = best_category(records, lex, keep)
    return grade(with_quote(kept, lex), categories)


# ------------------------------------------------------------- structured path

PAIN_POINT = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("issue_text", T.StringType()),
    T.StructField("severity", T.DoubleType()),
    T.StructField("urgency", T.DoubleType()),
    T.StructField("evidence_snippet", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("acute", T.BooleanType()),
])


def parse_extraction(replies: DataFrame) -> DataFrame:
    """Add ``items`` (array of pain points, null when unreadable) and ``readable``."""
    return (replies.withColumn("items", reply_items(F.col("response"), "pain_points", PAIN_POINT))
            .withColumn("readable", F.col("items").isNotNull()))


def flatten(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per pain point: ``keep`` columns, ``pos`` and the raw item fields ``it``."""
    return (parsed.filter("readable")
            .select(*keep, F.posexplode("items").alias("pos", "it")))


def candidate_columns(flat: DataFrame, keep: list[str]) -> DataFrame:
    """Clamped, cut and defaulted candidate rows from flattened pain points."""
    it = F.col("it")
    return flat.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        F.concat(F.lit("cand:"), F.col("record_id"), F.lit(":"), F.col("pos").cast("string")).alias("candidate_id"),
        it["category"].alias("category"),
        it["issue_text"].alias("issue_text"),
        clamp_grade(it["severity"]).alias("severity"),
        clamp_grade(it["urgency"]).alias("urgency"),
        F.substring(it["evidence_snippet"], 1, QUOTE_CHARS).alias("evidence_snippet"),
        F.coalesce(it["confidence"], F.lit(DEFAULT_CONFIDENCE)).alias("confidence"),
        F.coalesce(it["acute"], F.lit(False)).alias("acute"),
    )


def structured_extract(replies: DataFrame) -> DataFrame:
    """Every reply flattened, repeated record_ids included."""
    keep = ["reply_id", "record_id"]
    flat = flatten(parse_extraction(replies), keep)
    out = candidate_columns(flat, keep)
    return out.select("reply_id", "pos", "candidate_id", "record_id", "category", "issue_text",
                      "severity", "urgency", "evidence_snippet", "confidence", "acute")


def raw_grades(replies: DataFrame) -> DataFrame:
    """Flattened pain points with grades and confidence as given (for domain checks)."""
    flat = flatten(parse_extraction(replies), ["reply_id", "record_id"])
    it = F.col("it")
    return flat.select("reply_id", "record_id", "pos",
                       it["category"].alias("category"), it["issue_text"].alias("issue_text"),
                       it["severity"].alias("severity"), it["urgency"].alias("urgency"),
                       it["evidence_snippet"].alias("evidence_snippet"),
                       F.coalesce(it["confidence"], F.lit(DEFAULT_CONFIDENCE)).alias("confidence"))


def first_replies(replies: DataFrame) -> DataFrame:
    """Per record_id the earliest reply (ties: smaller reply_id)."""
    return first_by(replies, "record_id", ["scored_at", "reply_id"], ["response"])


def stored_candidates(replies: DataFrame) -> DataFrame:
    """Candidates of each record's first reply, with ``created_at`` = its scored_at.

    This is the candidate history every roll-up, alert and theme reads; the
    stable candidate order is (created_at, candidate_id).
    """
    firsts = parse_extraction(first_replies(replies))
    flat = flatten(firsts, ["record_id", "scored_at"])
    out = candidate_columns(flat, ["record_id", "scored_at"])
    return out.select(*CANDIDATE_COLUMNS, F.col("scored_at").alias("created_at"))


def quarantined(replies: DataFrame) -> DataFrame:
    """Replies that cannot be read as an extraction result."""
    return (parse_extraction(replies).filter(~F.col("readable"))
            .select("reply_id", "record_id", "scored_at"))


def first_reply_quarantine(replies: DataFrame) -> DataFrame:
    """Unreadable replies among each record's first reply."""
    return quarantined(first_replies(replies).select("reply_id", "record_id", "scored_at", "response"))
