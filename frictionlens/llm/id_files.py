"""Token ids in compressed files that give quick access to single short documents.

Each document's ids are compressed by themselves, with a zstandard dictionary that all
documents share, since short id arrays compress poorly alone. Documents lie in ascending
order of their keys. A file's rows are blocks of about a megabyte: the compressed documents
one after the other, an index of keys, offsets and numbers of ids, and the hash of the
dictionary. The dictionary lies in a table beside the blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window as W
from pyspark.sql import functions as F

from frictionlens.llm.texts import sliced
from frictionlens.llm.word_bpe import SLICE, spread, tokenizer_of, tokenizer_source
from frictionlens.session import checkpoint_root

END_ID = 2
DICTIONARY_BYTES = 64 << 10
#: Documents that the dictionary is trained on, at most; they are spread over the whole table by hash.
SAMPLED = 2000
#: Of a long document, the dictionary is trained on this many pieces of so many ids, evenly spread from its beginning to its end.
PIECES, PIECE_IDS = 16, 256
BLOCK_BYTES = 1 << 20
WORDS_KEPT = 1_000_000  # encoded words that a Python worker remembers
BLOCKS = "shard int, block int, least long, most long, base long, keys array<long>, counts array<int>, offsets array<int>, data binary, dictionary string"


class Encoder:
    """Encodes texts word by word and remembers the ids of words."""

    def __init__(self, source: str) -> None:
        self.tokenizer = tokenizer_of(source)
        self.dtype = self.tokenizer.dtype
        self.clear()

    def clear(self) -> None:
        self.at: dict[int, int] = {}
        self.length, self.ids, self.used = np.zeros(1 << 16, np.int64), np.zeros(1 << 18, self.dtype), 0
        self.start = np.zeros(1 << 16, np.int64)

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        new = self.tokenizer.encode(words)
        length = np.array([len(x) for x in new])
        first, size = len(self.at), int(length.sum())
        while first + len(new) > len(self.length):
            self.length, self.start = (np.concatenate([x, np.zeros_like(x)]) for x in (self.length, self.start))
        while self.used + size > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.length[first : first + len(new)] = length
        self.start[first : first + len(new)] = self.used + np.cumsum(length) - length
        self.ids[self.used : self.used + size] = np.concatenate(new)
        self.used += size
        self.at.update(zip(hashes, range(first, first + len(new)), strict=True))

    def encode(self, texts: list[str | None], end: int | None = None) -> list[np.ndarray]:
        """The ids of each text, then `end`."""
        if len(self.at) > WORDS_KEPT:
            self.clear()
        split = self.tokenizer.split(texts)
        hashes, first, back = np.unique(split.hashes, return_index=True, return_inverse=True)
        hashes = hashes.tolist()
        if new := [i for i, h in enumerate(hashes) if h not in self.at]:
            self._learn([hashes[i] for i in new], [split.word(i) for i in first[new].tolist()])
        words = np.array([self.at[h] for h in hashes], np.int64)[back]
        length = self.length[words]
        ids = self.ids[spread(self.start[words], length)]
        ends = np.concatenate([[0], np.cumsum(length)])[split.first]
        tail = np.array([] if end is None else [end], self.dtype)
        return [np.concatenate([ids[a:b], tail]) for a, b in zip(ends, ends[1:], strict=False)]


@cache
def encoder_of(source: str) -> Encoder:
    return Encoder(source)


def spread_pieces(ids: np.ndarray, pieces: int = PIECES, size: int = PIECE_IDS) -> np.ndarray:
    """The ids, or if they are more than `pieces` times `size`, pieces from all over them."""
    if len(ids) <= pieces * size:
        return ids
    starts = np.linspace(0, len(ids) - size, pieces).astype(np.int64)
    return ids[(starts[:, None] + np.arange(size)).ravel()]


def train_dictionary(documents: DataFrame, source: str, text: str = "text", sampled: int = SAMPLED) -> bytes:
    """A shared dictionary from the ids of at most `sampled` documents, of long ones `spread_pieces`; empty if they are too few to train one."""
    there = documents.where(F.length(text) > 0).select(F.col(text).alias("text"))
    share = min(1.0, 1.2 * sampled / max(1, there.count()))

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", SLICE):
            yield pa.RecordBatch.from_pydict({"ids": [spread_pieces(x).tobytes() for x in encoder_of(source).encode(batch.column("text").to_pylist())]})

    chosen = there.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30))).mapInArrow(arrays, "ids binary").limit(sampled)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(r[0]) for r in chosen.collect()]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _dictionary(data: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(data)} if data else {}


def write_ids(documents: DataFrame, path: str, source: str, key: str = "doc_id", text: str = "text", end_id: int | None = END_ID) -> None:
    """Encodes each row's text and writes `path`/blocks and `path`/dictionary.

    Rows lie in ascending order of the key, null first and repeated keys by the hash of their texts.
    Null texts count as empty: they hold the end id alone. Other columns are left out.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    trained = train_dictionary(rows, source)
    name = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(name, bytearray(trained))], "dictionary string, data binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press, encoder, shard = zstandard.ZstdCompressor(level=3, **_dictionary(trained)), encoder_of(source), TaskContext.get().partitionId()
        keys: list[int | None] = []
        counts: list[int] = []
        frames: list[bytes] = []
        base = block = size = 0

        def made() -> pa.RecordBatch:
            known = [k for k in keys if k is not None]
            offsets = np.cumsum([0, *map(len, frames)])[:-1].tolist()
            row = {"shard": shard, "block": block, "least": min(known, default=None), "most": max(known, default=None), "base": base, "keys": keys, "counts": counts, "offsets": offsets, "data": b"".join(frames), "dictionary": name}
            return pa.RecordBatch.from_pylist([row], layout)

        for batch in sliced(batches, "text", SLICE):
            for k, ids in zip(batch.column("key").to_pylist(), encoder.encode(batch.column("text").to_pylist(), end_id), strict=True):
                frame = press.compress(ids.tobytes())
                if frames and size + len(frame) > BLOCK_BYTES:
                    yield made()
                    base, block, size, keys, counts, frames = base + sum(counts), block + 1, 0, [], [], []
                keys.append(k)
                counts.append(len(ids))
                frames.append(frame)
                size += len(frame)
        if frames:
            yield made()

    layout = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("least", pa.int64()), ("most", pa.int64()), ("base", pa.int64()), ("keys", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())), ("offsets", pa.list_(pa.int32())), ("data", pa.binary()), ("dictionary", pa.string())])
    ordered = rows.withColumn("tie", F.xxhash64("text")).repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("key", "text")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_ids(spark: SparkSession, path: str, source: str, keys: tuple[int, int] | None = None) -> DataFrame:
    """key, start (ids of all documents before it), n_tokens and ids (little-endian unsigned 32-bit integers) of each document.

    With `keys`, the first and last key wanted, only blocks that may hold them are read, and only the documents asked for are decompressed.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    trained = bytes(spark.read.parquet(f"{path}/dictionary").first()["data"])
    totals = blocks.select("shard", F.aggregate("counts", F.lit(0).cast("long"), lambda s, n: s + n).alias("n")).groupBy("shard").agg(F.sum("n").alias("n"))
    before = totals.select("shard", (F.sum("n").over(W.orderBy("shard")) - F.col("n")).alias("before"))  # a row for each file
    wanted = blocks if keys is None else blocks.where((F.col("most") >= keys[0]) & (F.col("least") <= keys[1]))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, dtype = zstandard.ZstdDecompressor(**_dictionary(trained)), encoder_of(source).dtype
        for batch in batches:
            for row in range(len(batch)):
                b = batch.slice(row, 1).to_pylist()[0]
                starts = b["before"] + b["base"] + np.cumsum([0, *b["counts"]])
                ends = [*b["offsets"][1:], len(b["data"])]
                chosen = [i for i, k in enumerate(b["keys"]) if keys is None or k is not None and keys[0] <= k <= keys[1]]
                ids = [np.frombuffer(open_.decompress(b["data"][b["offsets"][i] : ends[i]]), dtype).astype("<u4").tobytes() for i in chosen]
                yield pa.RecordBatch.from_arrays([pa.array([b["keys"][i] for i in chosen], pa.int64()), pa.array(starts[chosen], pa.int64()), pa.array([b["counts"][i] for i in chosen], pa.int64()), pa.array(ids, pa.binary())], ["key", "start", "n_tokens", "ids"])

    placed = wanted.select("shard", "base", "keys", "counts", "offsets", "data").join(F.broadcast(before), "shard")
    return placed.mapInArrow(documents, "key long, start long, n_tokens long, ids binary")


def id_file_report(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Writes the ids of all documents and returns place, number and checksum of each document's ids as read back."""
    source, path = tokenizer_source(tokenizer), f"{checkpoint_root(spark)}/ids-{uuid4().hex}"
    write_ids(spark.read.parquet(f"{folder}/documents.parquet"), path, source)
    return read_ids(spark, path, source).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
