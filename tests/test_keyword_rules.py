"""Keyword matching, category choice, quotes and grades against a brute-force Python version.

All texts below are made up for the tests.
"""

import random
import re

from pyspark.sql import functions as F

from frictionlens.functions import text
from frictionlens.functions.lexicon import Lexicon, keyword_hit
from frictionlens.operators import extract

KEYWORDS = {
    "money": ["refund", "refund form", "$", "still owe", "owe"],
    "events": ["no volunteers", "left alone", "booth kit", "short-staffed"],
    "tired": ["worn out", "drained", "can't keep up"],
}
ACUTE = ["quitting", "step down"]
RANK = {"money": 0, "events": 1, "tired": 2}
LEX = Lexicon(keywords={c: sorted(p) for c, p in KEYWORDS.items()}, acute=sorted(ACUTE), rank=RANK)
WORD = re.compile(r"[\w]", re.UNICODE)

TEXTS = [
    "Refund please. The refund form is late.",
    "He showed up; nobody said they still owe us.",
    "I paid $40 myself! I am worn out and drained.",
    "We were left alone at the booth kit. No volunteers came.",
    "Prefund and showed and unrefunded do not count.",
    "  Leading blanks. Then a no-break space!   Is it split?",
    "Short-staffed, worn out; I'm quitting.",
    "écrefund after an accented letter does not count, but «refund» does.",
    "Nothing to see here.",
    "",
    "step down now. owe owe owe.",
    "_refund after underscore, 3refund after a digit.",
    'He said "drained" and "worn out" twice "drained".',
]


def py_hit(low: str, phrase: str) -> bool:
    if phrase == "$":
        return "$" in low
    start = low.find(phrase)
    while start >= 0:
        if start == 0 or not WORD.match(low[start - 1]):
            return True
        start = low.find(phrase, start + 1)
    return False


def py_best(text: str):
    low = text.lower()
    hits = {c: sum(py_hit(low, p) for p in ps) for c, ps in KEYWORDS.items()}
    acute = any(p in low for p in ACUTE)
    scored = [(c, h) for c, h in hits.items() if h]
    if not scored:
        return None
    cat, h = sorted(scored, key=lambda x: (-x[1], RANK[x[0]]))[0]
    if h < 2 and not acute:
        return None
    return cat, h, acute


def records(spark, texts):
    return spark.createDataFrame([(f"r{i}", t) for i, t in enumerate(texts)], "record_id string, content string")


def test_phrase_test_boundaries(spark):
    """Prefix phrases count separately; a phrase inside a word does not hit; quoting survives \\E."""
    texts = ["i am still owed money", "she showed up", "refund-form sent", "a \\e b", "x$y", "owe"]
    df = spark.createDataFrame([(t,) for t in texts], "low string")
    cols = [keyword_hit(df["low"], p).alias(f"c{i}") for i, p in enumerate(["owe", "owed", "still owe", "form",
                                                                          "\\e", "$"])]
    got = [tuple(r) for r in df.select(*cols).collect()]
    assert got == [
        (True, True, True, False, False, False),
        (False, False, False, False, False, False),
        (False, False, False, True, False, False),
        (False, False, False, False, True, False),
        (False, False, False, False, False, True),
        (True, False, False, False, False, False),
    ]


def test_hits_match_brute_force(spark):
    got = {(r.record_id, r.category): r.hits for r in extract.keyword_hits(records(spark, TEXTS), LEX).collect()}
    want = {}
    for i, t in enumerate(TEXTS):
        for c, ps in KEYWORDS.items():
            n = sum(py_hit(t.lower(), p) for p in ps)
            if n:
                want[(f"r{i}", c)] = n
    assert got == want


def test_random_texts_match_brute_force(spark):
    rng = random.Random(7)
    words = ["refund", "form", "owe", "still", "left", "alone", "no", "volunteers", "$5", "x", "é", "_", "worn",
             "out", "drained", "quitting", "booth", "kit", "-", "short-staffed", "showed", "Refund", "."]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 12))).replace(" - ", "-") for _ in range(300)]
    got = {r.record_id: (r.category, r.hits, r.acute)
           for r in extract.best_category(records(spark, texts), LEX).collect()}
    want = {f"r{i}": py_best(t) for i, t in enumerate(texts) if py_best(t) is not None}
    assert got == want


def test_gate_drops_acute_without_keyword_and_single_hit(spark):
    texts = ["I am quitting.", "One refund only.", "One refund and I am quitting."]
    got = {r.record_id: r.category for r in extract.best_category(records(spark, texts), LEX).collect()}
    assert got == {"r2": "money"}


def test_tie_goes_to_smaller_order(spark):
    got = extract.best_category(records(spark, ["refund and owe, left alone and no volunteers"]), LEX).collect()
    assert [(r.category, r.hits) for r in got] == [("money", 2)]


def test_quote_is_first_hit_sentence_cleaned(spark):
    texts = ['Hello there.  "Refund   is late,\tstill owe  me.  Bye"', "refund owe " + "word " * 60]
    kept = extract.best_category(records(spark, texts), LEX, ["record_id", "content"])
    got = {r.record_id: r.evidence_snippet for r in extract.with_quote(kept, LEX).collect()}
    assert got["r0"] == "Refund is late, still owe me."
    assert got["r1"] == " ".join(texts[1].split())[:200]


def test_candidate_grades_and_issue(spark):
    categories = spark.createDataFrame(
        [("money", 0, "Money", 3, 2, "Money is slow"), ("events", 1, "Events", 2, 2, "Events lack help")],
        "category string, ord int, label string, base_severity int, base_urgency int, issue_text string")
    texts = ["refund and still owe", "refund; I'm quitting"]
    got = {r.record_id: r for r in extract.keyword_candidates(records(spark, texts), LEX, categories).collect()}
    assert (got["r0"].severity, got["r0"].urgency, got["r0"].confidence, got["r0"].acute) == (3, 2, 0.8, False)
    assert got["r0"].issue_text == "Money is slow"
    assert (got["r1"].severity, got["r1"].urgency, got["r1"].confidence) == (5, 5, 0.9)
    assert got["r1"].issue_text.endswith("person signals they may step back / leave")
    assert got["r0"].candidate_id == "cand:r0"


def test_sentences_split_on_unicode_space(spark):
    from frictionlens.functions.text import sentences
    df = spark.createDataFrame([("  One. Two!  Three?Four. ",)], "t string")
    assert df.select(sentences(F.col("t"))).first()[0] == ["One.", "Two!", "Three?Four."]


def test_a_lexicon_of_thousands_of_phrases(spark):
    many = Lexicon(keywords={"many": [f"phrase {i} of many" for i in range(6000)], "few": ["rare \\e word"]}, acute=[], rank={"many": 0, "few": 1})
    texts = ["phrase 17 of many and phrase 5999 of many", "phrase 17 of none", "a rare \\E word"]
    got = {(r.record_id, r.category): r.hits for r in extract.keyword_hits(records(spark, texts), many).collect()}
    assert got == {("r0", "many"): 2, ("r2", "few"): 1}


def test_each_phrase_is_tested_once(spark):
    plan = extract.best_category(records(spark, TEXTS), LEX)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == len(KEYWORDS)


def test_trim_takes_the_white_space_of_the_pattern_without_running_it(spark):
    texts = [f"{c}{c}a{c}b{c}" for c in map(chr, range(0x3100))] + ["", " \n", "\u2003a\n\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    pattern = F.regexp_replace("t", rf"^{text.UNICODE_SPACE_CLASS}+|{text.UNICODE_SPACE_CLASS}+$", "")
    assert df.filter(~text.unicode_trim(F.col("t")).eqNullSafe(pattern)).count() == 0
    assert "regexp" not in df.select(text.unicode_trim(F.col("t")))._jdf.queryExecution().optimizedPlan().toString()
