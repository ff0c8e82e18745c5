"""Language proportions of texts that may mix languages.

Letter trigrams, hashed into a fixed number of buckets, are counted for each language over
labelled texts. A new text counts as a mixture: expectation-maximisation finds the
proportions under which its trigrams are most likely. The languages it is said to hold are
the set with the highest likelihood after a penalty for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frictionlens.llm.texts import sliced, text_bytes

BUCKETS = 4096
#: Labelled texts of each language that the trigram counts are learned from, about.
TEXTS_PER_LANGUAGE = 3000
ROUNDS = 12
#: Log-likelihood that a further language has to add, for each unit of log(trigrams).
PENALTY = 2.0
UNKNOWN = "und"
_TEXTS_AT_ONCE = 256


class Model(NamedTuple):
    """`log` holds log P(bucket | language) by language and bucket."""

    languages: list[str]
    log: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Small numbers for bytes of letters, which any byte outside ASCII may be part of; 1 for all others."""
    table = np.ones(256, np.uint32)
    table[0x61:0x7B] = np.arange(2, 28)
    table[0x41:0x5B] = np.arange(2, 28)
    table[0x80:] = np.arange(28, 156)
    return table


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """How often each bucket occurs in each text. Trigrams reach over one gap between words, but not into the next text."""
    data, offsets = text_bytes(texts)
    letters = _letters()[data]
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    if len(letters) < 3:
        return counts
    codes = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77) + letters[2:] * np.uint32(0xC2B2AE3D)
    codes = (codes ^ (codes >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(20)
    for i, (start, end) in enumerate(zip(offsets, np.maximum(offsets[1:] - 2, offsets[:-1]), strict=False)):
        counts[i] = np.bincount(codes[start:end], minlength=BUCKETS)
    counts[:, _blank()] = 0
    return counts


@cache
def _blank() -> int:
    """The bucket of three bytes that aren't letters."""
    code = np.array([(0x9E3779B1 + 0x85EBCA77 + 0xC2B2AE3D) & 0xFFFFFFFF], np.uint32)
    return int(((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(20))[0])


def learn(documents: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = TEXTS_PER_LANGUAGE) -> Model:
    """Counts trigrams by language over labelled rows; rows without text or label are left out.

    Of a language with more texts, a share is taken by the hash of the text, so that about
    `texts_per_language` are read. Each task returns one row of counts for each language.
    """
    labelled = documents.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    there = {row[0]: row[1] for row in labelled.groupBy("lang").count().collect()}
    if not there:
        return Model([], np.zeros((0, BUCKETS)))
    share = F.create_map(*(F.lit(x) for name, n in there.items() for x in (name, min(1.0, texts_per_language / n))))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in sliced(batches):
            names = np.array(batch.column("lang").to_pylist())
            for start in range(0, len(names), _TEXTS_AT_ONCE):
                counts = trigram_counts(batch.column("text").slice(start, _TEXTS_AT_ONCE))
                for name in set(part := names[start : start + _TEXTS_AT_ONCE]):
                    sums[name] = sums.get(name, 0) + counts[part == name].sum(0, dtype=np.float64)
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "counts": [x.tolist() for x in sums.values()]})

    by_bucket = chosen.mapInArrow(counted, "lang string, counts array<double>").select("lang", F.posexplode("counts").alias("bucket", "n"))
    languages = sorted(there)
    total = np.full((len(languages), BUCKETS), 0.5)
    for name, bucket, n in by_bucket.groupBy("lang", "bucket").agg(F.sum("n")).collect():
        total[languages.index(name), bucket] += n
    return Model(languages, np.log(total / total.sum(1, keepdims=True)))


def proportions(counts: np.ndarray, log: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """The share of each language in each text, 0 for languages outside the chosen set."""
    likely = np.exp(log).astype(np.float32)
    size = np.maximum(counts.sum(1), 1)
    mix = np.full((len(counts), len(log)), 1 / len(log), np.float32)

    def better(mix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        each = np.maximum(mix @ likely, 1e-30)
        return mix * ((counts / each) @ likely.T) / size[:, None], (counts * np.log(each)).sum(1)

    for _ in range(rounds):
        mix, _ = better(mix)
    order = np.argsort(-mix, 1)
    best, gain = np.zeros_like(mix), np.full(len(mix), -np.inf)
    for k in range(1, len(log) + 1):  # the k largest shares, alone
        only = np.zeros_like(mix)
        np.put_along_axis(only, order[:, :k], np.take_along_axis(mix, order[:, :k], 1), 1)
        only /= np.maximum(only.sum(1, keepdims=True), 1e-30)
        worth = better(only)[1] - PENALTY * k * np.log(size + 1)
        best[worth > gain] = only[worth > gain]
        gain = np.maximum(gain, worth)
    return best


def add_languages(documents: DataFrame, model: Model, text: str = "text", to: str = "language") -> DataFrame:
    """Adds a struct to each row: lang (the largest share), score (that share) and shares (by language, 0 left out).

    Texts that are null or have no letter, and all texts if nothing was learned, get `und` with score 0.
    A column that already has the name `to` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop(to).withColumn(to, F.lit(None).cast("struct<lang:string,score:double,shares:map<string,double>>"))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, log = shared.value
        for batch in sliced(batches, text):
            out: list[dict] = []
            for start in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.column(text).slice(start, _TEXTS_AT_ONCE)
                known = [bool(languages) and any(map(str.isalpha, t.as_py() or "")) for t in part]
                shares = proportions(trigram_counts(part), log) if any(known) else [()] * len(part)
                for ok, row in zip(known, shares, strict=True):
                    most = int(np.argmax(row)) if ok else 0
                    out.append({"lang": languages[most], "score": float(row[most]), "shares": [(a, float(b)) for a, b in zip(languages, row, strict=True) if b > 0]} if ok else {"lang": UNKNOWN, "score": 0.0, "shares": []})
            at = batch.schema.get_field_index(to)
            yield batch.set_column(at, batch.schema.field(at), pa.array(out, batch.schema.field(at).type))

    return kept.mapInArrow(named, kept.schema)


def held_out(key: Column) -> Column:
    """A third of all keys, by their CRC-32 as text; a null key is not held out."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labels of the documents that are not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn(documents.where(~held_out(F.col("doc_id"))))
    named = add_languages(documents.select("doc_id", "text"), model)
    return named.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"), F.least(F.col("language.score"), F.lit(1.0)).alias("score"), F.col("language.shares").alias("shares"))
