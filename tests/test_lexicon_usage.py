"""Use of lexicon phrases, against each phrase tried on each text. Phrases and texts are made up for the test."""

import random
import re
from collections import Counter

from frictionlens.functions.lexicon import Lexicon
from frictionlens.operators.usage import lexicon_usage
from frictionlens.plans import batch
from frictionlens.plans.context import Context

TERMS = "term_id bigint, category string, pattern string, kind string"
ORDS = {"pay": 2, "tools": 1, "time": None}


def hit(kind, pattern, low):
    if kind == "acute" or pattern == "$":
        return pattern in low
    at = low.find(pattern)
    while at > 0 and re.match(r"\w", low[at - 1]):
        at = low.find(pattern, at + 1)
    return at >= 0


def candidate(hits, ords):
    """Category of a record's candidate by its distinct (kind, category, pattern) hits, or None."""
    counts = Counter(c for kind, c, _ in hits if kind == "keyword" and c is not None)
    if not counts:
        return None
    order = lambda c: (-counts[c], ords.get(c) is None, ords.get(c) or 0, c)
    best = min(counts, key=order)
    return best if counts[best] >= 2 or any(kind == "acute" for kind, _, _ in hits) else None


def brute_force(terms, texts, ords):
    records, decisive = Counter(), Counter()
    for text in texts:
        rows = [t for t in terms if t[2] is not None and t[3] in ("keyword", "acute") and hit(t[3], t[2], text.lower())]
        records.update(t[0] for t in rows)
        own = candidate({(t[3], t[1], t[2]) for t in rows}, ords)
        if own is not None:
            decisive.update(t[0] for t in rows if candidate({(o[3], o[1], o[2]) for o in rows if o is not t}, ords) != own)
    return {t[0]: (records[t[0]], decisive[t[0]]) for t in terms}


def usage(spark, terms, texts, ords):
    table = spark.createDataFrame(terms, TERMS)
    lexicon = Lexicon.from_tables(table, spark.createDataFrame(list(ords.items()), "category string, ord int"))
    records = spark.createDataFrame([("inbox_mail", f"email:{i}", t) for i, t in enumerate(texts)], "source_adapter string, record_id string, content string")
    return {r.term_id: (r.records, r.decisive) for r in lexicon_usage(records, table, lexicon).collect()}


def test_odd_phrases_and_texts(spark):
    terms = [(1, "pay", "$", "keyword"), (2, "pay", "late pay", "keyword"), (3, "pay", "late pay", "keyword"), (4, "tools", "schedul", "keyword"),
             (5, "tools", "(app", "keyword"), (6, "time", "é", "keyword"), (7, None, "quit", "acute"), (8, "pay", "quit", "acute"), (9, None, "leave", "acute"),
             (10, None, "orphan", "keyword"), (11, "time", None, "keyword"), (12, "time", "😀 ok", "keyword"), (13, "tools", "app", "other"), (14, "time", "a", "keyword")]
    texts = ["", "Late pay, 5$", "late  pay", "Rescheduling", "Scheduling (app) crashes", "x(app", "été 😀 ok", "a😀 ok", "I acquitted; leaves late pay", "schedules: leave",
             "orphans leave", "_app a_b", "late pay " * 3000, "$ é a schedule", "schedule $ (app late pay", "\n\tlate pay\nquit"]
    assert usage(spark, terms, texts, ORDS) == brute_force(terms, texts, ORDS)


def test_twenty_thousand_phrases(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé1_", k=rng.randint(1, 5))) for _ in range(400)]
    phrase = lambda: rng.choice(["", "", "", "#", "-"]) + rng.choice([" ", " ", "-"]).join(rng.choices(words, k=rng.randint(1, 3)))
    terms = [(i, rng.choice(list(ORDS)), phrase(), "keyword") for i in range(20_000)] + [(20_000 + i, None, phrase(), "acute") for i in range(20)]
    texts = [rng.choice([" ", ", #"]).join(rng.choices(words, k=12)) for _ in range(60)]
    found = usage(spark, terms, texts, ORDS)
    assert found == brute_force(terms, texts, ORDS)
    assert sum(n for n, _ in found.values()) > 1000


def test_no_keywords(spark):
    assert usage(spark, [(1, None, "quit", "acute")], ["I quit", "no"], {}) == {1: (1, 0)}
    assert usage(spark, [(1, None, None, "acute")], ["I quit"], {}) == {1: (0, 0)}


def test_given_tables(spark, data_root):
    for folder in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        c = Context(spark, folder)
        texts = [r.content for frame in (c.canonical_mail(), c.canonical_calls()) for r in frame.select("content").collect()]
        terms = [tuple(r) for r in c.lexicon_terms.select("term_id", "category", "pattern", "kind").collect()]
        ords = {r.category: r.ord for r in c.categories.collect()}
        found = [(r.term_id, r.records, r.decisive) for r in batch.lexicon_usage(spark, folder).collect()]
        assert len(found) == len(terms)
        assert {t: (n, d) for t, n, d in found} == brute_force(terms, texts, ords)
