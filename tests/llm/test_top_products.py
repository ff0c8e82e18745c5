import math
import random
import struct

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from frictionlens.llm import top_products

VECTORS = "vec_id long, embedding array<float>, score string"


def brute(rows, k=5):
    usable = {(i, tuple(math.floor(256 * x) for x in v)) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q, v in usable:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), i) for i, w in usable if i != q)
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def search(spark, rows, **more):
    vectors = spark.createDataFrame([(*r, "x") for r in rows], VECTORS).select("vec_id", top_products.whole_steps(F.col("embedding")).alias("embedding"), "score")
    return sorted(tuple(r) for r in top_products.top_products(vectors, F.col("vec_id") % 50 == 0, **more).collect())


def test_results_are_those_of_all_products(spark):
    rng = random.Random(2)
    rows = [(i, [nearest_float(rng.gauss(0, 0.2) * (1 + i % 7)) for _ in range(12)]) for i in range(900)]
    rows += [(i, rows[50][1]) for i in range(900, 1300)]  # one vector, many times
    rows += [(None, rows[0][1]), (2000, None), (2001, [math.nan] * 12), (2002, [math.inf, *[0.0] * 11]), (2003, [None, *[1.0] * 11]), (2050, [9.0]), (2100, []), (2150, [0.0] * 12)]
    expected = brute(rows)
    assert search(spark, rows) == expected
    assert search(spark, rows, queries_per_block=7) == expected


def nearest_float(x):
    """The nearest value that a table of floats can hold."""
    return struct.unpack("f", struct.pack("f", x))[0]


def test_few_and_no_vectors(spark):
    assert search(spark, []) == []
    assert search(spark, [(0, [1.0])]) == []
    assert search(spark, [(0, [1.0]), (3, [2.0]), (2, [2.0])]) == [(0, 1, 2, 256 * 512), (0, 2, 3, 256 * 512)]


def test_large_numbers_are_exact(spark):
    assert search(spark, [(0, [2.0**20, 1.0]), (1, [2.0**20, 3.0])]) == [(0, 1, 1, 2**56 + 3 * 2**16)]


@pytest.mark.parametrize(("steps", "row_by_row"), [(2**8, False), (2**25, True)])
def test_vectors_of_one_length_are_scored_by_matrix_products_where_those_are_exact(monkeypatch, steps, row_by_row):
    x = np.random.default_rng(5).normal(size=(3000, 16))
    x = np.floor(steps * x / np.linalg.norm(x, axis=1)[:, None])
    ids, asks, pairs, products = np.arange(len(x)), np.arange(0, len(x), 100), [], top_products.products
    monkeypatch.setattr(top_products, "products", lambda a, b: pairs.append(len(a)) or products(a, b))
    frame = pd.DataFrame({"id": ids, "vector": list(x)}).iloc[np.argsort(-np.linalg.norm(x, axis=1))]
    found = pd.concat(top_products.search(iter([frame]), asks, x[asks], np.eye(16), 5))
    whole = x.astype(np.int64)
    scores = whole[asks] @ whole.T
    expected = {(int(a), int(i), int(row[i])) for a, row in zip(asks, scores, strict=True) for i in np.lexsort((ids, -row))[:6] if i != a}
    assert set(found.itertuples(index=False, name=None)) == expected
    assert (sum(pairs) > 0.1 * scores.size) == row_by_row
