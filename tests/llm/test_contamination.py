import re

import pytest

from frictionlens.llm import contamination

from .conftest import WORDS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(text, items, window):
    """Compares every window of every item with every place."""
    words = words_of(text)
    hit, found = set(), set()
    for item, other in items:
        theirs = words_of(other)
        size = min(window, len(theirs))
        for start in range(len(theirs) - size + 1 if theirs else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == theirs[start : start + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("pattern_chars", [60, 2_000_000])
def test_hits_are_those_of_every_window(spark, pattern_chars):
    a, b = " ".join(WORDS[:9]), "Été, ou! " * 4
    items = [(1, a), (10, a.upper()), (2, b), (3, "Tiny one"), (4, None), (5, "..."), (6, "w3 w4 w5 w6 w7 x y")]
    texts = [None, "", "!!", a, f"zz-{a}\n{b}", " ".join(WORDS[2:8]), "a tiny  ONE. tiny one one", "w0 w1 w2 w3 w4x", "été ou " * 3000, " ".join(WORDS) * 3, a, a]
    documents = spark.createDataFrame([(i, t, 5, "n") for i, t in enumerate(texts)], "doc_id long, text string, n_words int, Passages string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_passages(documents, benchmark, window=5, pattern_chars=pattern_chars).collect()
    assert len(found) == len(texts)
    for row in found:
        passages, text = row[-1], texts[row.doc_id]
        assert (passages.n_words, passages.n_hit, passages["items"]) == brute(text, items, 5), text
        assert sum(len(words_of(text[s.start : s.end])) for s in passages.spans) == passages.n_hit


def test_given_documents(spark, data_root):
    folder = f"{data_root}/odd"
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").where("item_id is not null").collect()]
    texts = spark.read.parquet(f"{folder}/documents.parquet")
    patterns = {}
    for item, text in items:
        words = words_of(text)
        for start in range(max(1, len(words) - 12) if words else 0):
            patterns.setdefault(tuple(words[start : start + 13]), set()).add(str(item))
    for row in contamination.find_passages(texts, spark.read.parquet(f"{folder}/benchmark.parquet")).collect():
        words, hit, found = words_of(row.text), set(), set()
        for size in {len(p) for p in patterns}:
            for at in range(len(words) - size + 1):
                if ids := patterns.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    found |= ids
        assert (row.passages.n_words, row.passages.n_hit, row.passages["items"]) == (len(words), len(hit), sorted(found))


def test_without_items_or_documents(spark):
    documents = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination.find_passages(documents, none).first().passages.n_hit == 0
    assert contamination.find_passages(documents.limit(0), none).collect() == []
