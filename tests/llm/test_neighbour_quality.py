import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from frictionlens.llm import neighbour_quality as quality

from .conftest import WORDS

SCHEMA = "doc_id long, text string, score string"


def made_up(rng, good):
    """Plain sentences, or one of three kinds of junk."""
    words = rng.choices(WORDS[:300], k=rng.randrange(20, 200))
    kind = 0 if good else rng.randrange(1, 4)
    return [" ".join(words), " | ".join(words), "!! ".join(words).upper(), " ".join(w for w in words[:20] for _ in range(9))][kind]


def test_held_out_junk_is_told_apart(spark):
    rng = random.Random(1)
    good = [rng.random() < 0.8 for _ in range(1500)]
    texts = [made_up(rng, g) for g in good]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good) if i % 3], "doc_id long, quality int")
    found = {r.doc_id: r.quality for r in quality.add_scores(documents, quality.learn(documents, labels)).collect()}
    assert np.mean([(found[i] >= 0.3) == good[i] for i in range(0, 1500, 3)]) > 0.98


def test_votes_are_those_of_all_pairs():
    rng = np.random.default_rng(2)
    vectors, mine = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (rng.standard_normal((400, 8)), rng.standard_normal((50, 8))))
    model = quality.Model(None, None, vectors, rng.integers(0, 2, 400).astype(float), 0.5)
    for vector, score in zip(mine, quality.votes(mine, model, 5), strict=True):
        near = sorted(((float(vector @ v), y) for v, y in zip(vectors, model.labels, strict=True)), reverse=True)[:5]
        assert score == pytest.approx(sum(s**quality.SHARPNESS * y for s, y in near) / sum(s**quality.SHARPNESS for s, _ in near))


def test_directions_are_the_singular_vectors():
    texts = np.random.default_rng(3).standard_normal((200, 60)).astype(np.float32) * np.geomspace(1, 1e-3, 60, dtype=np.float32)
    exact = np.linalg.svd(texts, full_matrices=False)[2][:5].T
    assert np.abs(np.abs(np.sum(exact * quality.strongest_directions(texts, 5), 0)) - 1).max() < 1e-3


def test_odd_rows(spark):
    texts = [None, "", " .. ", "a", "a", "a b " * 50_000, "ü"]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "a", "x")], SCHEMA)
    labels = spark.createDataFrame([(3, 1), (5, 0), (6, None), (None, 1), (99, 1)], "doc_id long, quality int")
    model = quality.learn(documents, labels)
    rows = quality.add_scores(documents, model).collect()
    scores = {r.doc_id: r.quality for r in rows}
    assert len(rows) == 8 and rows[0].score == "x" and len(model.labels) == 2
    assert scores[0] == scores[1] == scores[2] == 0.5 and scores[3] == scores[4] == scores[None] > scores[5]
    assert all(0 <= s <= 1 for s in scores.values())


def test_nothing_to_learn_from_and_no_rows(spark):
    documents, none = spark.createDataFrame([(1, "a", "x")], SCHEMA), spark.createDataFrame([], "doc_id long, quality int")
    assert [r.quality for r in quality.add_scores(documents, quality.learn(documents, none)).collect()] == [0.5]
    empty = documents.where(F.lit(False))
    assert quality.add_scores(empty, quality.learn(empty, none)).collect() == []
    assert [len(x) for x in quality.term_counts(pa.array([], pa.string()))] == [0, 0, 0]


def test_the_report_is_right_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = quality.quality_report(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    assert len(rows) > 50 and np.mean([r.predicted == r.quality for r in rows]) > 0.95
