import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from frictionlens.llm import near_duplicates as near
from frictionlens.llm.texts import text_bytes, words_of

from .conftest import WORDS

ROWS = "doc_id long, text string, `row` string, id long"


def changed(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return words


def classes(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r.class_id, []).append(r.key)
    return sorted(sorted(g) for g in groups.values())


def brute_classes(texts):
    """Compares all pairs by the share of common five-word passages, and joins what is linked."""
    parts = []
    for text in texts:
        words = (text or "").lower().split()
        parts.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else {id(text), len(parts)})
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(parts[i] & parts[j]) >= 0.8 * len(parts[i] | parts[j]):
                group = [group[j] if g == group[i] else g for g in group]
    return sorted(sorted(i for i, g in enumerate(group) if g == k) for k in set(group))


def test_classes_are_those_of_all_pairs(spark, stored):
    rng = random.Random(4)
    texts = [None, "", "", "one", "One", "a b c", "a b c d", "x " * 9]
    shared = rng.choices(WORDS, k=60)  # a passage that texts share without being copies
    for size in (12, 60, 200, 1500):
        for _ in range(4):
            words = rng.choices(WORDS, k=size)
            texts += [" ".join(w) for w in (words, words, changed(rng, words, 1), changed(rng, words, size // 80), changed(rng, words, size // 8), [*shared, *rng.choices(WORDS, k=100)])]
    middle = rng.choices(WORDS, k=300)
    texts += [" ".join(changed(rng, middle, 4)) for _ in range(60)]
    documents = stored([(i, t, "r", 0) for i, t in enumerate(texts)], ROWS)
    assert classes(near.classes_of(documents).collect()) == brute_classes(texts)


def test_short_texts_with_a_word_added_are_found(spark, stored):
    rng = random.Random(5)
    texts = [rng.sample(WORDS, 9) for _ in range(300)]
    documents = stored([(2 * i + k, " ".join(t[: 8 + k]), "r", 0) for i, t in enumerate(texts) for k in range(2)], ROWS)
    assert classes(near.classes_of(documents).collect()) == [[2 * i, 2 * i + 1] for i in range(300)]


def test_no_similar_pair_is_out_of_reach(spark):
    rng = random.Random(6)
    texts = []
    for size in (5, 9, 40, 300, 3000):
        words = rng.choices(WORDS, k=size)
        texts += [" ".join(w) for w in (words, words[: size - size // 6], *(changed(rng, words, rng.randint(1, 1 + size // 40)) for _ in range(12)))]
    shingles = near.shingles_of(words_of(*text_bytes(pa.array(texts))))
    rows = near.sketch_rows(spark.createDataFrame([(str(i).encode(), t) for i, t in enumerate(texts)], "id binary, text string"))
    one, other = (rows.select(F.struct("*").alias(name)) for name in ("one", "other"))
    reached = {(int(r.a), int(r.b)) for r in one.crossJoin(other).where(near._in_reach("one", "other", 0.8)).select(F.col("one.id").alias("a"), F.col("other.id").alias("b")).collect()}
    similar = {(i, j) for i, a in enumerate(shingles) for j, b in enumerate(shingles) if near.similarity(a, b) > 0}
    assert len(texts) < len(similar) and similar <= reached and len(reached) < len(texts) ** 2 / 3


def test_pairs_in_a_sketch_of_thousands_are_found(stored, monkeypatch):
    """All texts share their sketches, as pages do whose least shingles lie in a common passage."""
    sketch_rows = near.sketch_rows
    monkeypatch.setattr(near, "sketch_rows", lambda texts: sketch_rows(texts).withColumn("sketches", F.array(*[F.lit(1).cast("long")] * 3)))
    rng = random.Random(7)
    texts = [rng.choices(WORDS, k=40) for _ in range(4000)]
    texts += [[*t, "more"] for t in texts[:5]]
    found = classes(near.classes_of(stored([(i, " ".join(t), "r", 0) for i, t in enumerate(texts)], ROWS)).collect())
    assert [g for g in found if len(g) > 1] == [[i, 4000 + i] for i in range(5)]


def test_one_row_of_each_class_stays(spark, stored):
    text = " ".join(WORDS[:80])
    rows = [(i, t, "r", 5) for i, t in enumerate([text, text, text.upper(), f"{text} more", "other", None, None])] + [(0, text, "r", 5), (None, text, "r", 5), (4, "other", "r", 5)]
    left = near.without_near_copies(stored(rows, ROWS)).collect()
    assert sorted((r.doc_id, r.text) for r in left if r.text) == [(0, text), (4, "other")]
    assert sorted(r.doc_id for r in left if r.text is None) == [5, 6] and left[0].__fields__ == ["doc_id", "text", "row", "id"]


def test_order_counts():
    rng = random.Random(1)
    words = rng.choices(WORDS, k=400)
    of = lambda w: near.shingles_of(words_of(*text_bytes(pa.array([" ".join(w)]))))[0]
    assert near.similarity(of(words), of(words)) == 1
    assert near.similarity(of(words), of([*words[200:], *words[:200]])) == 0
    assert len(np.unique(of(["same"] * 50))) == 46


def test_an_empty_table(stored):
    assert near.classes_of(stored([], ROWS)).collect() == []
    assert near.without_near_copies(stored([], ROWS)).collect() == []
