"""Finds stretches of words that repeat periodically, and texts without the repeats.

A run is a stretch of consecutive words with smallest period q (words q apart are equal) that
holds at least three periods and 24 words, and that no neighbouring word extends. A run of period q
holds a whole block of B <= q words, counted from the start of the data, that occurs again q words
later. So, for blocks of 8, 16, 32 and so on words, all places from B to 2B words after a block are
compared with it at once: words are numbers, and the sum of squared differences at each place comes from
one convolution, by a number-theoretic transform. A sum of zero is an occurrence, and its distance
is a period to try: the words before and after are compared until they differ.

Sums are exact modulo a prime. An occurrence always gives zero; the comparison of words removes the
rare other zeros. Blocks with a word that doesn't come again soon enough can't occur again and are left out.

Null and empty texts have no words and no runs. Each row is looked at by itself, so repeated rows get
equal results. A text of n words takes about 200 n bytes while it is looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frictionlens.llm.texts import sliced, text_bytes

#: A run's least number of words and of periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: White space between words.
SEPARATORS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
#: 15 * 2 ** 27 + 1, so that transforms of up to 2 ** 27 numbers exist. 31 generates all numbers below it.
PRIME, GENERATOR = 2013265921, 31
SMALLEST_BLOCK = 8
#: Numbers that are transformed at once, so that they stay in the processor's cache.
AT_ONCE = 1 << 16
RUNS = "array<struct<start:long,length:long,period:long>>"


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words, one text after the other; text `i` has words `first[i]` to `first[i + 1]`."""
    data, offsets = text_bytes(texts)
    inside = ~np.isin(data, SEPARATORS)
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    starts, ends = edges[:-1], edges[1:]
    there = inside[starts]
    size = np.concatenate([[0], np.cumsum((ends - starts)[there])])
    words = pa.Array.from_buffers(pa.large_string(), len(size) - 1, [None, pa.py_buffer(size), pa.py_buffer(data[inside])])
    return words, np.searchsorted(starts[there], offsets)


def labels_of(words: pa.Array, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number from 1 for each distinct word of each text, and how far on the same number comes again."""
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    both = text * (len(codes) + 1) + codes
    order = np.argsort(both, kind="stable")
    same = np.diff(both[order]) == 0
    labels, again = np.ones(len(codes), np.int64), np.full(len(codes), np.iinfo(np.int64).max)
    labels[order[1:]] += np.cumsum(~same)
    again[order[:-1][same]] = np.diff(order)[same]
    return labels, again


@cache
def _factors(half: int, inverse: bool) -> np.ndarray:
    """Powers of a root of one of order 2 * half, as a column."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    out, step = np.ones(half, np.uint64), pow(root, -1 if inverse else 1, PRIME)
    done = 1
    while done < half:
        out[done : 2 * done] = out[:done] * np.uint64(pow(step, done, PRIME)) % np.uint64(PRIME)
        done *= 2
    return out[:, None, None]


def transform(columns: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each column, without division by the length for the inverse. Lengths are powers of two."""
    length, width = columns.shape
    x = columns.reshape(1, length, width)
    while (half := len(x)) < length:
        even, odd = x[:, : x.shape[1] // 2], x[:, x.shape[1] // 2 :]
        odd = odd * _factors(half, inverse) % np.uint64(PRIME)
        x = np.concatenate([even + odd, even + (np.uint64(PRIME) - odd)])
        x -= np.uint64(PRIME) * (x >= np.uint64(PRIME))
    return x.reshape(length, width)


def occurrences(labels: np.ndarray, starts: np.ndarray, block: int, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks that occur again `nearest` to `nearest + block - 1` words on, as start and distance. `labels` go on with zeros."""
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    prime, many = np.uint64(PRIME), max(1, AT_ONCE // (2 * block))
    for part in (starts[i : i + many] for i in range(0, len(starts), many)):
        after = labels[part + nearest + np.arange(2 * block)[:, None]].astype(np.uint64)
        own = np.zeros_like(after)
        own[:block] = labels[part + np.arange(block)[:, None]]
        products = transform(transform(own, inverse=True) * transform(after) % prime, inverse=True)[:block]
        products = products * np.uint64(pow(2 * block, -1, PRIME)) % prime
        squares = np.zeros((2 * block + 1, len(part)), np.uint64)
        np.cumsum(after * after % prime, 0, out=squares[1:])
        differences = squares[block : 2 * block] - squares[:block] + (own * own % prime).sum(0) + np.uint64(2) * (prime - products)
        distance, column = np.nonzero(differences % prime == 0)
        found.append((part[column], distance + nearest))
    start, distance = (np.concatenate(x) for x in zip(*found, strict=True))
    return start, distance


def _alike(one: np.ndarray, other: np.ndarray) -> int:
    """How many numbers the two have in common at their beginning."""
    done, step, end = 0, 64, min(len(one), len(other))
    while done < end:
        differ = one[done : min(done + step, end)] != other[done : min(done + step, end)]
        if (at := int(differ.argmax())) or differ[0]:
            return done + at
        done += len(differ)
        step *= 2
    return end


def runs_in(labels: np.ndarray, again: np.ndarray, longest: int) -> np.ndarray:
    """All runs as rows of start, end and period, by start and then period. No text has more than `longest` words."""
    found: dict[tuple[int, int], int] = {}
    size = SMALLEST_BLOCK
    gaps = again[: len(again) // size * size].reshape(-1, size).max(1) if len(again) else again
    nearest = 1
    padded = np.concatenate([labels, np.zeros(4 * max(longest, size), np.int64)])
    backwards = labels[::-1]
    while LEAST_PERIODS * nearest <= longest:
        starts, distances = occurrences(padded, np.flatnonzero(gaps < nearest + size) * size, size, nearest)
        order = np.lexsort((distances, starts))
        starts, distances = starts[order], distances[order]
        open_ = np.ones(len(starts), bool)

        def explained(start: int, end: int, period: int) -> None:
            """Closes what lies within a stretch of this period: it can't lead to another one."""
            a, b = np.searchsorted(starts, [start, end])
            open_[a:b] &= (distances[a:b] % period != 0) | (starts[a:b] + distances[a:b] + size > end)

        for (start, end), period in found.items():
            explained(start, end, period)
        at = 0
        while at < len(open_) and open_[at:].any():
            at += int(open_[at:].argmax())
            open_[at] = False
            start, period = int(starts[at]), int(distances[at])
            right = _alike(labels[start:], labels[start + period :])
            if right < size:
                continue
            from_end = len(labels) - start
            left = _alike(backwards[from_end:], backwards[from_end - period :])
            start, end = start - left, start + right + period
            explained(start, end, period)
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                found[start, end] = min(period, found.get((start, end), period))
        if nearest < size:
            nearest = size
        else:
            size *= 2
            nearest = size
            gaps = gaps[: len(gaps) // 2 * 2].reshape(-1, 2).max(1)
    rows = sorted((start, period, end) for (start, end), period in found.items())
    return np.array(rows, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _looked_at(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed text of each text."""
    words, first = words_of(texts)
    runs = runs_in(*labels_of(words, first), int(np.diff(first).max(initial=0)))
    start, end, period = runs.T
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    kept = np.cumsum(change)[:-1] == 0
    before = np.concatenate([[0], np.cumsum(kept)])
    lists = pa.ListArray.from_arrays(pa.array(before[first].astype(np.int32)), words.filter(pa.array(kept)))
    owner = np.searchsorted(first, start, "right") - 1
    fields = [pa.array(x) for x in (start - first[owner], end - start, period)]
    of_text = np.searchsorted(start, first).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(of_text), pa.StructArray.from_arrays(fields, ["start", "length", "period"])), pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())


def add_runs(documents: DataFrame, text: str = "text", to: str = "repeats") -> DataFrame:
    """Adds a struct to each row: runs (start, length and period in words, by start and then period) and collapsed.

    `collapsed` holds the words that no run contains after its first period, joined by single spaces; it is
    empty for a null text. A column that already has the name `to` is replaced.
    """
    kept = documents.drop(to).withColumn(to, F.lit(None).cast(f"struct<runs:{RUNS},collapsed:string>"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, text):
            at = batch.schema.get_field_index(to)
            done = pa.StructArray.from_arrays(_looked_at(batch.column(text)), ["runs", "collapsed"])
            yield batch.set_column(at, batch.schema.field(at), done.cast(batch.schema.field(at).type))

    return kept.mapInArrow(found, kept.schema)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document, the number of runs, the one with the most periods (the first of equals), and digests of all runs and of the collapsed text."""
    runs = F.col("repeats.runs")
    more = lambda one, best: one.length * best.period > best.length * one.period
    best = F.aggregate(runs, runs[0], lambda best, one: F.when(more(one, best), one).otherwise(best))
    lines = F.transform(runs, lambda r: F.concat_ws(",", r.start, r.length, r.period))
    rows = add_runs(documents.select("doc_id", "text")).select("doc_id", F.size(runs).cast("long").alias("n_runs"), F.when(F.size(runs) > 0, best).alias("best"), F.concat(F.array_join(lines, "\n"), F.when(F.size(runs) > 0, "\n").otherwise("")).alias("lines"), "repeats.collapsed")
    return rows.select("doc_id", "n_runs", "best.*", F.expr("1000 * best.length div best.period").alias("exponent_milli"), F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
