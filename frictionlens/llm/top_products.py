"""Exact top-k search by inner product over norm-sorted vectors.

Vectors are rotated onto the right singular vectors of the whole table, which puts most
of each vector's length into its first components. Every task takes its vectors by
descending length, computes the partial sum over those first components and bounds the
rest by Cauchy-Schwarz; only pairs whose bound reaches a query's k-th best score so far
are scored in full. Scores are computed on the given integers, so results are exact.
Where vectors are about equally long and point everywhere, the bound leaves most pairs open; those of a
block are then scored by one matrix product, not row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

#: Queries that are sent to the executors at once; more are searched for in further passes.
QUERIES_PER_BLOCK = 20_000
HEAD = 0.25  # share of the rotated components in the partial sum
ROWS, COLUMNS = 2048, 512  # vectors and queries of one matrix product
PAIRS = 1 << 15  # pairs that are scored row by row or ranked at once, which bounds a task's memory
MANY = 0.02  # share of open pairs from which a matrix product of the whole block is cheaper than theirs row by row
_SAFE = 2.0**52  # up to here sums of integers are exact as doubles


def whole_steps(vector: Column, steps: int = 256) -> Column:
    """floor(steps * x) of each component as double; null if the vector is null or a component is null or not finite."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double"))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, scaled)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def rotation_of(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all rows, by falling singular value, from the sum of x xᵀ: `width`² numbers from each task."""

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for frame in frames:
            x = _matrix(frame["vector"], width)
            total += x.T @ x
        yield pd.DataFrame({"row": range(width), "sums": list(total)})

    by_row = vectors.select("vector").mapInPandas(sums, "row int, sums array<double>")
    summed = by_row.select("row", F.posexplode("sums").alias("column", "value")).groupBy("row", "column").agg(F.sum("value").alias("value"))
    gram = np.zeros((width, width))
    for row, column, value in summed.collect():
        gram[row, column] = value
    return np.linalg.eigh(np.nan_to_num(gram))[1][:, ::-1]


class Best:
    """The k best scores of each query so far; of equal scores the smaller id is better."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.query = self.id = self.score = np.zeros(0, np.int64)
        self.least = np.full(queries, -np.inf)  # a score below it can't be among the best

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = (np.concatenate(x) for x in ((self.query, query), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.least[query[last]] = score[last]
        kept = rank < self.k
        self.query, self.id, self.score = query[kept], ids[kept], score[kept]


def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Row-wise inner products of integers held as doubles."""
    if len(x) and np.abs(x).max(initial=0) * np.abs(y).max(initial=0) * x.shape[1] >= _SAFE:
        return np.array([sum(int(a) * int(b) for a, b in zip(p, q, strict=True)) for p, q in zip(x, y, strict=True)], np.int64)
    return np.einsum("ij,ij->i", x, y).astype(np.int64)


def search(frames: Iterator[pd.DataFrame], ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    """The best k of one task's vectors, which come by descending length, for each query."""
    head = max(1, int(HEAD * rotation.shape[0]))
    turned = queries @ rotation
    rest, length = (np.linalg.norm(m, axis=1) for m in (turned[:, head:], turned))
    largest = np.abs(queries).max(initial=0) * queries.shape[1]
    best, done, rows = Best(len(ids), k), False, 8 * k
    for frame in frames:
        start = 0
        while start < len(frame) and not done:
            taken = frame.iloc[start : start + rows]  # few at first, so that most pairs already meet a k-th score
            start, rows = start + rows, min(ROWS, 4 * rows)
            x = _matrix(taken["vector"], len(rotation))
            own = taken["id"].to_numpy()
            long = np.linalg.norm(x, axis=1)
            slack = 1e-9 * (1 + long.max() * length)  # more than the rounding of doubles
            open_ = np.flatnonzero(length * long.max() + slack >= best.least)
            if not len(open_):
                done = True  # all vectors to come are shorter still
            y = x @ rotation
            y_rest = np.linalg.norm(y[:, head:], axis=1)
            exact = np.abs(x).max(initial=0) * largest < _SAFE
            for at in range(0, len(open_), COLUMNS):
                q = open_[at : at + COLUMNS]
                bound = turned[q, :head] @ y[:, :head].T + np.outer(rest[q], y_rest)
                near = (bound + slack[q, None] >= best.least[q, None]) & (ids[q, None] != own[None, :])
                many = exact and near.mean() > MANY
                if many:
                    scores = queries[q] @ x.T
                    near &= scores >= best.least[q, None]
                i, j = np.nonzero(near)
                for part in range(0, len(i), PAIRS):
                    row, found = i[part : part + PAIRS], j[part : part + PAIRS]
                    asks = q[row]
                    score = scores[row, found].astype(np.int64) if many else products(queries[asks], x[found])
                    good = score >= best.least[asks]
                    best.add(asks[good], own[found[good]], score[good])
    yield pd.DataFrame({"query_id": ids[best.query], "vec_id": best.id, "score": best.score})


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", queries_per_block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """The `k` rows with the highest inner product for each query row: query_id, rank, vec_id, score.

    `vector` holds whole numbers as doubles. Rows with null id or null vector take no part; a shorter
    vector counts as if filled up with zeros. Rows with the query's own id are no candidates; of
    repeated query ids the largest vector asks. Repeated candidate rows each take a rank. Equal
    scores rank by id. An empty table has no result.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asks")).where("id is not null and vector is not null")
    width = usable.agg(F.max(F.size("vector"))).first()[0]
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    by_length = usable.select("id", "vector").sortWithinPartitions(length.desc())
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    if width:
        rotation = rotation_of(usable, width)
        asking = usable.where("asks").groupBy("id").agg(F.max("vector").alias("vector"))
        rows = asking.toLocalIterator(prefetchPartitions=True)
        while block := [row for _, row in zip(range(queries_per_block), rows)]:
            shared = spark.sparkContext.broadcast((np.array([r[0] for r in block]), _matrix([r[1] for r in block], width), rotation, k))
            found = found.union(by_length.mapInPandas(lambda frames, shared=shared: search(frames, *shared.value), found.schema))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth embedding, in steps of 1/256."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", whole_steps(F.col("embedding")).alias("embedding"))
    return top_products(vectors, F.col("vec_id") % 50 == 0)
