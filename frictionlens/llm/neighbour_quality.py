"""Scores the quality of texts by the labels of the most similar labelled texts.

A text counts by its terms: its words and what stands between them, hashed into a fixed number of buckets, and
a few terms that say how large a share of its words follows an equal word. Terms are weighted by how few of all texts hold them. The strongest
directions in which labelled texts differ (latent semantics) turn each text into a short vector. The vectors of the labelled
texts are broadcast, each text is compared with all of them, block by block, and its nearest
neighbours vote with their labels, weighted by similarity.

What is broadcast is bounded by the number of labelled texts that are learned from; how rare terms are is counted over
all texts. Texts without a term, null ones too, get the share of good labels as their score, and all texts get 0.5 if
no label was given. Repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frictionlens.llm.texts import run_hashes, sliced, text_bytes, words_of

BUCKETS = 1 << 13
#: Length of a text's vector.
DIRECTIONS = 64
#: Labelled texts that are learned from, about, taken over the whole table by the hash of their keys.
LABELLED = 3000
NEIGHBOURS = 7
#: How much more the nearest ones count: votes are similarities to this power.
SHARPNESS = 8
_TEXTS_AT_ONCE = 256
#: Shares of words that follow an equal word. Each one that a text reaches is a term, as often as the text has words.
REPEATING = (0.03, 0.1, 0.2, 0.4, 0.6, 0.8)


class Model(NamedTuple):
    """`rarity` by bucket, `directions` by bucket and place, `vectors` of labelled texts and their `labels`, and the share of good ones."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    usual: float


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each text holds each bucket's terms, as text, bucket and count."""
    data, offsets = text_bytes(texts)
    words = words_of(data, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    next_start = np.append(words.starts[1:], len(data))
    next_start = np.minimum(next_start, offsets[1:][text])
    between = run_hashes(data.astype(np.uint64) + np.uint64(1), words.ends, next_start)
    hashed = np.concatenate([words.hashes, between]) % np.uint64(BUCKETS - len(REPEATING)) + np.uint64(len(REPEATING))
    both, n = np.unique(np.concatenate([text, text]) * BUCKETS + hashed.astype(np.int64), return_counts=True)
    equal = text[1:][(words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])]
    size = np.diff(words.first)
    share = np.bincount(equal, minlength=len(texts)) / np.maximum(size, 1)
    who, level = np.nonzero(share[:, None] >= REPEATING)
    return np.concatenate([who, both // BUCKETS]), np.concatenate([level, both % BUCKETS]), np.concatenate([size[who], n])


def weighted(rows: np.ndarray, buckets: np.ndarray, counts: np.ndarray, size: int, rarity: np.ndarray) -> np.ndarray:
    """A row of unit length for each text, by bucket."""
    out = np.zeros((size, len(rarity)), np.float32)
    out[rows, buckets] = (1 + np.log(counts)) * rarity[buckets]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def strongest_directions(texts: np.ndarray, size: int, rounds: int = 4) -> np.ndarray:
    """The leading right singular vectors, from products with a few random ones."""
    basis = np.random.default_rng(5).standard_normal((texts.shape[1], min(size + 16, *texts.shape)), np.float32)
    for _ in range(rounds):
        basis = np.linalg.qr(texts.T @ (texts @ basis))[0]
    return basis @ np.linalg.svd(texts @ basis, full_matrices=False)[2][:size].T


def vectors_of(texts: np.ndarray, directions: np.ndarray) -> np.ndarray:
    out = texts @ directions
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def votes(vectors: np.ndarray, model: Model, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """The share of good labels among each vector's nearest neighbours, weighted by similarity."""
    if not len(model.labels):
        return np.full(len(vectors), model.usual)
    near = vectors @ model.vectors.T
    k = min(neighbours, near.shape[1])
    nearest = np.argpartition(-near, k - 1, 1)[:, :k]
    weight = np.maximum(np.take_along_axis(near, nearest, 1), 0).astype(np.float64) ** SHARPNESS
    total = weight.sum(1)
    return np.where(total > 1e-12, (weight * model.labels[nearest]).sum(1) / np.maximum(total, 1e-12), model.usual)


def rarity_of(documents: DataFrame, text: str = "text") -> np.ndarray:
    """The logarithm of all texts by those that hold a term, by bucket. Each task returns one row."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, size = np.zeros(BUCKETS, np.int64), 0
        for batch in sliced(batches):
            holding += np.bincount(term_counts(batch.column("text"))[1], minlength=BUCKETS)
            size += len(batch)
        yield pa.RecordBatch.from_pydict({"holding": pa.array([[*holding.tolist(), size]], pa.list_(pa.int64()))})

    tasks = documents.select(F.col(text).alias("text")).mapInArrow(counted, "holding array<long>")
    total = np.zeros(BUCKETS + 1)
    for bucket, n in tasks.select(F.posexplode("holding").alias("bucket", "n")).groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return np.log((1 + total[-1]) / (1 + total[:-1])).astype(np.float32)


def learn(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", labelled: int = LABELLED) -> Model:
    """Learns from about `labelled` texts at most, whose keys `labels` gives with 1 for good and 0 for bad; nulls are left out.

    How rare terms are is counted over all `documents`, with or without label.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).where("key is not null and label is not null")
    share = min(1.0, labelled / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            rows, buckets, counts = (x.astype(np.int32) for x in term_counts(batch.column("text")))
            order = np.argsort(rows, kind="stable")
            cuts = np.searchsorted(rows[order], np.arange(1, len(batch)))
            packed = [pa.array([x.tobytes() for x in np.split(values[order], cuts)], pa.binary()) for values in (buckets, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), *packed], ["label", "buckets", "counts"])

    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")  # as many keys as texts are learned from
    found = texts.select("label", "text").mapInArrow(terms, "label double, buckets binary, counts binary").collect()
    rarity = rarity_of(documents, text)
    if not found:
        return Model(rarity, np.zeros((BUCKETS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0), 0.5)
    buckets, counts = ([np.frombuffer(r[name], np.int32) for r in found] for name in ("buckets", "counts"))
    rows = np.repeat(np.arange(len(found)), [len(x) for x in buckets])
    whole = weighted(rows, np.concatenate(buckets), np.concatenate(counts), len(found), rarity)
    directions = strongest_directions(whole, DIRECTIONS)
    labels_ = np.array([r.label for r in found])
    return Model(rarity, directions, vectors_of(whole, directions), labels_, float(labels_.mean()))


def add_scores(documents: DataFrame, model: Model, text: str = "text", to: str = "quality") -> DataFrame:
    """Adds a score from 0 to 1 to each row; higher scores mean that a good text is likelier. A column that already has the name `to` is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop(to).withColumn(to, F.lit(None).cast("double"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in sliced(batches, text):
            scores = [np.zeros(0)]
            for start in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.column(text).slice(start, _TEXTS_AT_ONCE)
                scores.append(votes(vectors_of(weighted(*term_counts(part), len(part), model.rarity), model.directions), model))
            at = batch.schema.get_field_index(to)
            yield batch.set_column(at, batch.schema.field(at), pa.array(np.minimum(np.concatenate(scores), 1.0)))

    return kept.mapInArrow(scored, kept.schema)


def held_out(key: Column) -> Column:
    """A fifth of all keys, by their CRC-32 as text; a null key is not held out."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_report(spark: SparkSession, folder: str, least: float = 0.3) -> DataFrame:
    """The quality of each document, learned from the labels of documents that are not held out; `predicted` is 1 from a score of `least` on."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = add_scores(documents, learn(documents, labels), to="score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
