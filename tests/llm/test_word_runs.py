import random
import re
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pyarrow as pa

from frictionlens.llm import word_runs

ROWS = "doc_id long, text string, repeats int, runs string"


def brute_runs(words):
    """Tries each period at each place; rows of start, period and end."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(24, 3 * period) and end > at:
                found.setdefault((at, end + period), period)
            at = max(end, at + 1)
    return sorted((start, period, end) for (start, end), period in found.items())


def repetitive(rng):
    """Made-up words with periods of many lengths, one inside the other, and words between."""
    words = []
    for _ in range(rng.randrange(5)):
        base = rng.choices("abcd"[: rng.choice([2, 4])], k=rng.choice([1, 2, 3, 5, 8, 13, 16, 31, 32, 33, 70]))
        if rng.random() < 0.3:
            base = base * 3 + ["z"]
        words += (base * rng.randrange(1, 9))[: rng.randrange(1, 400)]
    return words


def test_runs_are_those_of_every_period_tried(spark):
    rng = random.Random(1)
    texts = [(rng.choice([" ", "\n", " \t\r"]).join(repetitive(rng))) for _ in range(150)]
    texts += [None, "", " \n", "a", "a " * 23, "a " * 24, "a b " * 30, "ö   " * 40, "x y " * 20000, texts[0], texts[0]]
    rows = spark.createDataFrame([(i, t, 0, "r") for i, t in enumerate(texts)], ROWS)
    done = {r.doc_id: r for r in word_runs.add_runs(rows).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_runs(words) if len(words) < 9000 else [(0, 2, len(words))]
        assert [(r.start, r.period, r.start + r.length) for r in done[i].repeats.runs] == runs
        after = {k for start, period, end in runs for k in range(start + period, end)}
        assert done[i].repeats.collapsed == " ".join(w for k, w in enumerate(words) if k not in after)
        assert (done[i].text, done[i].runs) == (text, "r")


def test_the_report(spark):
    rng = random.Random(2)
    texts = [" ".join(repetitive(rng)) for _ in range(60)] + [None, "one"]
    for r in word_runs.run_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        runs = brute_runs((texts[r.doc_id] or "").split())
        best = min(runs, key=lambda x: (-Fraction(x[2] - x[0], x[1]), x[0], x[1]), default=None)
        assert r.n_runs == len(runs)
        assert (r.start, r.period, r.length) == ((best[0], best[1], best[2] - best[0]) if best else (None, None, None))
        assert r.exponent_milli == (1000 * r.length // r.period if best else None)
        assert r.runs_sha256 == sha256("".join(f"{a},{b - a},{q}\n" for a, q, b in runs).encode()).hexdigest()


def test_transform_gives_exact_products():
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, word_runs.PRIME, (2, 64, 3), dtype=np.uint64)
    products = word_runs.transform(word_runs.transform(a) * word_runs.transform(b) % np.uint64(word_runs.PRIME), inverse=True)
    for column in range(3):
        x, y = a[:, column].tolist(), b[:, column].tolist()
        assert [int(p) for p in products[:, column]] == [64 * sum(x[i] * y[(k - i) % 64] for i in range(64)) % word_runs.PRIME for k in range(64)]


def test_an_empty_table(spark):
    assert word_runs.run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    runs, collapsed = word_runs._looked_at(pa.array([], pa.string()))
    assert len(runs) == len(collapsed) == 0
