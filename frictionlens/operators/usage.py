"""How often each phrase of the lexicon hits, and how many candidates depend on it.

A lexicon grows to thousands of phrases, most of which never hit. Testing every phrase on every text would cost
their product. Here each text is cut where a keyword may begin, and an equality join on the first characters finds the few
phrases that can begin there. The planner broadcasts the phrases while they are small; the texts' own words are then
never shuffled, only the hits are.

Attrition cues and ``$`` hit anywhere, also inside words, so these few are searched in each text one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frictionlens.functions.lexicon import ANYWHERE, WORD_CHAR, Lexicon
from frictionlens.operators.extract import is_corroborated
from frictionlens.sources.joins import written

#: First characters of a phrase that the join compares; the rest is compared only where these agree.
KEY_CHARS = 6
#: The rest of a word and the character after it: a keyword can begin where such a piece begins, and nowhere else.
PIECE = rf"{WORD_CHAR}*(?:(?!{WORD_CHAR})[\s\S])?"
RECORD = ["source_adapter", "record_id"]


def pieces(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))


def distinct_phrases(terms: DataFrame) -> DataFrame:
    """The lexicon's phrases, with ``rows`` = how many of its rows state the same one. Cues are one whatever their category."""
    usable = terms.filter(F.col("pattern").isNotNull() & F.col("kind").isin("keyword", "acute"))
    category = F.when(F.col("kind") == "keyword", F.col("category"))
    return (usable.groupBy("kind", category.alias("category"), F.lower("pattern").alias("phrase"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min("term_id").alias("phrase_id")))


def phrase_hits(records: DataFrame, phrases: DataFrame) -> DataFrame:
    """``RECORD`` and ``phrase_id`` of each hit; a phrase that occurs repeatedly may come repeatedly."""
    low = records.select(*RECORD, F.lower("content").alias("low"))
    anywhere = (F.col("kind") == "acute") | (F.col("phrase") == ANYWHERE)
    begins = phrases.filter(~anywhere).withColumn("key", F.substring("phrase", 1, KEY_CHARS))
    size = begins.agg(F.max(F.size(pieces(F.col("phrase")))).alias("pieces"), F.max(F.length("phrase")).alias("chars"),
                      F.collect_set(F.length("key")).alias("keys")).first()
    found = []
    if size["keys"]:
        ahead = lambda _, i: F.substring(F.array_join(F.slice("pieces", i + 1, size["pieces"]), ""), 1, size["chars"])
        starts = (low.select(*RECORD, pieces(F.col("low")).alias("pieces"))
                  .select(*RECORD, F.explode(F.array_distinct(F.transform("pieces", ahead))).alias("ahead")))
        keyed = starts.select(*RECORD, "ahead", F.explode(F.array_distinct(F.array(*[F.substring("ahead", 1, n) for n in sorted(size["keys"])]))).alias("key"))
        found.append(keyed.join(begins, "key").filter(F.startswith("ahead", "phrase")).select(*RECORD, "phrase_id"))
    # Cues are a short list by nature, like the lexicon's own use of them.
    cues = [F.struct(F.lit(r["phrase"]).alias("phrase"), F.lit(r["phrase_id"]).alias("phrase_id"))
            for r in phrases.filter(anywhere).select("phrase", "phrase_id").collect()]
    if cues:
        hit = F.filter(F.array(*cues), lambda cue: F.contains(F.col("low"), cue["phrase"]))
        found.append(low.select(*RECORD, F.inline(hit)).select(*RECORD, "phrase_id"))
    return reduce(DataFrame.unionByName, found) if found else low.select(*RECORD, F.lit(0).cast("bigint").alias("phrase_id")).limit(0)


def with_decisive(hits: DataFrame, lex: Lexicon) -> DataFrame:
    """Per record and phrase that hits it: would the record lose its candidate, or its category, without the phrase?

    ``hits`` has ``RECORD`` and a distinct phrase's phrase_id, kind, category and rows.
    """
    phrase = F.struct("phrase_id", "kind", "category", "rows")
    each = hits.groupBy(*RECORD).agg(F.collect_set(phrase).alias("phrases"))
    of = lambda c: F.size(F.filter("phrases", lambda p: (p["kind"] == "keyword") & (p["category"] == c)))
    score = lambda n, rank, c: F.struct(n.alias("hits"), rank.alias("neg_rank"), c.alias("category"))
    scores = [score(of(c), F.lit(-lex.rank[c]), F.lit(c)) for c in lex.categories]
    if not scores:
        return each.select(F.explode("phrases").alias("p")).select("p.phrase_id", F.lit(False).alias("decisive"))
    cues = F.size(F.filter("phrases", lambda p: p["kind"] == "acute"))
    scored = each.select("phrases", F.array(*scores).alias("scores"), cues.alias("cues"))
    scored = scored.withColumn("best", F.array_max("scores"))
    second = F.array_max(F.filter("scores", lambda s: s["category"] != F.col("best.category")))
    best, acute = F.col("best"), F.col("cues") > 0
    fewer = score(best["hits"] - 1, best["neg_rank"], best["category"])
    # Without one of its phrases the winner is overtaken, or no longer corroborated.
    keyword = F.coalesce(second > fewer, F.lit(False)) | ~is_corroborated(best["hits"] - 1, acute)
    facts = scored.select("phrases", best["category"].alias("winner"), is_corroborated(best["hits"], acute).alias("candidate"),
                          keyword.alias("keyword"), ((best["hits"] == 1) & (F.col("cues") == 1)).alias("cue"))
    p = F.col("p")
    needed = F.when(p["kind"] == "acute", F.col("cue")).otherwise(F.col("keyword") & p["category"].eqNullSafe(F.col("winner")))
    return (facts.select(F.explode("phrases").alias("p"), "winner", "candidate", "keyword", "cue")
            .select("p.phrase_id", (F.col("candidate") & (p["rows"] == 1) & needed).alias("decisive")))


def lexicon_usage(records: DataFrame, terms: DataFrame, lex: Lexicon) -> DataFrame:
    """One row per row of ``terms``: the ``records`` that it hits, and those whose candidate needs it (``decisive``).

    Rows without a pattern, or of an unknown kind, hit nothing. Where two rows state the same phrase neither is decisive.
    """
    phrases = written(distinct_phrases(terms), "lexicon-phrases")
    hits = phrase_hits(records, phrases).join(phrases.drop("phrase"), "phrase_id")
    used = with_decisive(hits, lex).groupBy("phrase_id").agg(F.count(F.lit(1)).alias("records"), F.count_if("decisive").alias("decisive"))
    counted = phrases.join(used, "phrase_id").select("kind", F.col("category").alias("of"), "phrase", "records", "decisive")
    category = F.when(terms["kind"] == "keyword", terms["category"])
    same = (terms["kind"] == counted["kind"]) & category.eqNullSafe(counted["of"]) & (F.lower(terms["pattern"]) == counted["phrase"])
    return terms.join(counted, same, "left").select(
        "term_id", terms["kind"], terms["category"], "pattern",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"), F.coalesce("decisive", F.lit(0)).cast("bigint").alias("decisive"))
