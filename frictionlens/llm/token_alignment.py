"""Aligns the tokens of two tokenizers and counts, over all texts, which of their ids end together.

The first tokenizer (ids `a`) is a byte-level BPE of the `tokenizers` library, the second one (ids `b`) a
sentencepiece model, which puts a space before each text; the first one gets that space too. Both cut the same
bytes, so a text falls into groups at the bytes where tokens of both end. The two tokens that end a group are
a link. Texts are encoded once and their ids written to the shared folder, about 1.5 bytes for each byte of text.

Of two linked tokens, one ends with the other. So the two vocabularies alone bound the pairs of ids that can ever be
linked, a few hundred thousand, whatever the texts. A minimal perfect hash gives each of these pairs a slot. Every
task counts its links in one dense vector by slot, the vectors are summed level by level, and a second pass
over the ids aligns them again and looks their links up. A slot's pair is compared with the one looked for.

Texts that are null or empty, or that one of the tokenizers changes (joined tokens don't give its bytes back),
have no tokens. Repeated rows count each time. Special tokens inside texts are plain text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers.pre_tokenizers import ByteLevel

from frictionlens.llm.tables import written
from frictionlens.llm.texts import mixed, sliced

#: How byte-level tokenizers split texts before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Count vectors that one task sums.
FAN_IN = 32
#: Slots of a count vector that lie in one row.
SLOTS_PER_ROW = 1 << 16
SLICE_BYTES = 1 << 17
MARK = "_is_row"
FIELDS = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class Sources(NamedTuple):
    """Contents of the two tokenizer files."""

    byte_level: str
    pieces: bytes


class Alignment(NamedTuple):
    """Ids of all texts in a row. Text `i` has ids `first_a[i]` to `first_a[i + 1]`, and likewise `b`; `ends_*` has the last place of each group."""

    a: np.ndarray
    b: np.ndarray
    first_a: np.ndarray
    first_b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray


def tokenizer_files(byte_level: str | None = None, pieces: str | None = None) -> Sources:
    """Reads the files at two paths, by default those of the folder that TOKENIZER_DIR names."""
    with open(byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        first = file.read()
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return Sources(first, file.read())


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: its own code, or the next one left for codes above 255."""
    own = {c: ord(c) for c in ByteLevel.alphabet() if ord(c) < 256}
    left = sorted(set(range(256)) - set(own.values()))
    return own | dict(zip(sorted(c for c in ByteLevel.alphabet() if ord(c) > 255), left, strict=True))


class Tokenizers:
    """Both tokenizers and the bytes of their tokens; one in each Python process."""

    def __init__(self, sources: Sources) -> None:
        parsed, values = json.loads(sources.byte_level), _byte_values()
        special = {t["content"] for t in parsed["added_tokens"]}
        ranks = {bytes(values[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
        self.byte_level = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a = [b""] * (1 + max(ranks.values()))
        for token, i in ranks.items():
            self.a[i] = token
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=sources.pieces)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b = [bytes([int(name[1:-1], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.dtypes = [np.dtype("<u2" if len(tokens) <= 1 << 16 else "<u4") for tokens in (self.a, self.b)]
        self._sizes = [np.array([*map(len, tokens)]) for tokens in (self.a, self.b)]
        self._bytes = [pa.array(tokens, pa.large_binary()) for tokens in (self.a, self.b)]
        marked = [f"{i}{end}" for tokens, ends in ((self.a, ",|"), (self.b, ",;")) for end in ends for i in range(len(tokens))]
        self._marked = pa.array(marked, pa.large_string())

    def _joined(self, which: int, ids: list[list[int]]) -> tuple[np.ndarray, list[bytes]]:
        """All ids in a row, and the joined bytes of each text's tokens."""
        first = np.cumsum([0, *map(len, ids)])
        flat = np.fromiter(chain.from_iterable(ids), np.int64, first[-1])
        _, offsets, data = self._bytes[which].take(pa.array(flat)).buffers()
        whole, at = data.to_pybytes() if data else b"", np.frombuffer(offsets, np.int64)[first].tolist()
        return flat, [whole[i:j] for i, j in zip(at, at[1:], strict=False)]

    def encode(self, texts: list[str | None]) -> list[pa.Array]:
        """The ids `a` and `b` of each text, as bytes; none where one of the tokenizers changes the text."""
        ids = [[self.byte_level.encode_ordinary(f" {t}") if t else [] for t in texts], self.pieces.encode([t or "" for t in texts], num_threads=1)]
        (a, bytes_a), (b, bytes_b) = (self._joined(which, x) for which, x in enumerate(ids))
        same = np.array([bool(t) and f" {t}".encode() == x == y for t, x, y in zip(texts, bytes_a, bytes_b, strict=True)], bool)
        out = []
        for which, (flat, x) in enumerate(zip((a, b), ids, strict=True)):
            length = np.array([*map(len, x)], np.int64)
            dtype = self.dtypes[which]
            offsets = np.concatenate([[0], np.cumsum(length * same)]) * dtype.itemsize
            packed = flat[np.repeat(same, length)].astype(dtype).tobytes()
            out.append(pa.Array.from_buffers(pa.large_binary(), len(x), [None, pa.py_buffer(offsets), pa.py_buffer(packed)]).cast(pa.binary()))
        return out

    def align(self, a: pa.Array, b: pa.Array) -> Alignment:
        """Aligns the ids that `encode` gave."""
        ids, firsts, ends = [], [], []
        for column, dtype, sizes in zip((a, b), self.dtypes, self._sizes, strict=True):
            column = column.cast(pa.large_binary())  # may move the slice's offset
            _, offsets, data = column.buffers()
            at = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1] // dtype.itemsize if len(column) else np.zeros(1, np.int64)
            ids.append(np.frombuffer(data or b"", dtype)[at[0] : at[-1]].astype(np.int64))
            firsts.append(at - at[0])
            ends.append(np.cumsum(sizes[ids[-1]]))
        end = np.zeros((2, 1 + int(ends[0][-1]) if len(ends[0]) else 1), bool)
        end[0, ends[0]] = end[1, ends[1]] = True
        return Alignment(*ids, *firsts, np.flatnonzero(end[1, ends[0]]), np.flatnonzero(end[0, ends[1]]))

    def written_groups(self, x: Alignment) -> pa.Array:
        """Each text's groups, like `a1,a2|b1;a3|b2,b3`."""
        places, marks = [], []
        for ids, ends, others, base in ((x.a, x.ends_a, np.concatenate([[0], x.ends_b + 1]), 0), (x.b, x.ends_b, x.ends_a + 1, 2 * len(self.a))):
            last = np.zeros(len(ids), np.int64)
            last[ends] = 1
            places.append(np.arange(len(ids)) + others[np.cumsum(last) - last])
            marks.append(base + ids + last * len(self.a if base == 0 else self.b))
        order = np.empty(len(x.a) + len(x.b), np.int64)
        order[np.concatenate(places)] = np.concatenate(marks)
        _, offsets, data = self._marked.take(pa.array(order)).buffers()
        first = np.frombuffer(offsets, np.int64)[x.first_a + x.first_b].copy()
        return pc.ascii_rtrim(pa.Array.from_buffers(pa.large_string(), len(first) - 1, [None, pa.py_buffer(first), data]), ";").cast(pa.string())

    def possible_pairs(self) -> np.ndarray:
        """All pairs of ids of which one token ends with the other, as a * 2 ** 32 + b."""
        by_bytes: list[dict[bytes, list[int]]] = [{}, {}]
        for known, tokens in zip(by_bytes, (self.a, self.b), strict=True):
            for i, token in enumerate(tokens):
                known.setdefault(token, []).append(i)
        shorter_b = [i << 32 | j for i, token in enumerate(self.a) for k in range(len(token)) for j in by_bytes[1].get(token[k:], ())]
        shorter_a = [i << 32 | j for j, token in enumerate(self.b) for k in range(1, len(token)) for i in by_bytes[0].get(token[k:], ())]
        return np.array(shorter_b + shorter_a, np.int64)


@cache
def tokenizers_of(sources: Sources) -> Tokenizers:
    return Tokenizers(sources)


class PairSlots:
    """A minimal perfect hash: each of n distinct keys has a slot of its own below n.

    On each level, keys that fall on a place alone get the next slots, and the others go on to the next level.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[np.ndarray] = []
        placed = []
        done = 0
        while len(keys):
            at = self._places(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(at, minlength=2 * len(keys)) == 1
            self.levels.append(np.where(alone, done + np.cumsum(alone) - 1, -1).astype(np.int32))
            fits = alone[at]
            placed.append(keys[fits][np.argsort(at[fits])])
            done += len(placed[-1])
            keys = keys[~fits]
        self.keys = np.concatenate([np.zeros(0, np.int64), *placed])

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        return (mixed((keys.astype(np.uint64) ^ seed) * np.uint64(0xC2B2AE3D27D4EB4F)) % np.uint64(size)).astype(np.int64)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for keys that have none."""
        out, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, slots in enumerate(self.levels):
            out[open_] = slots[self._places(keys[open_], level, len(slots))]
            open_ = open_[out[open_] < 0]
        return np.where((out >= 0) & (self.keys[out] == keys), out, -1) if len(self.keys) else out


class PairCounts(NamedTuple):
    slots: PairSlots
    counts: np.ndarray


def _links(slots: PairSlots, x: Alignment) -> np.ndarray:
    found = slots.of(x.a[x.ends_a] << 32 | x.b[x.ends_b])
    if (found < 0).any():
        raise ValueError("tokens that end together but don't share their last bytes")
    return found


def summed(vectors: DataFrame) -> DataFrame:
    """The sum of count vectors (task, part, counts) as one vector. Each level's sums are written to the shared folder."""

    def added(rows: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(x, np.int64) for x in rows.column("counts").to_pylist()], 0)
        return pa.table({"task": rows.column("task").slice(0, 1), "part": rows.column("part").slice(0, 1), "counts": pa.array([total.tobytes()], pa.binary())})

    vectors = written(vectors, "pair-counts")
    while (vectors.agg(F.max("task")).first()[0] or 0) > 0:
        above = vectors.withColumn("task", F.expr(f"int(task div {FAN_IN})"))
        vectors = written(above.groupBy("task", "part").applyInArrow(added, vectors.schema), "pair-counts")
    return vectors


def _others(frame: DataFrame, *without: str) -> Column:
    """All other columns as the struct `row`. A struct needs a field, even if there is no other column."""
    return F.struct(F.lit(True).alias(MARK), *[f"`{c}`" for c in frame.drop(*without).columns]).alias("row")


def _in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encoded rows in batches of at most SLICE_BYTES of ids `a`, or of one row."""
    for batch in batches:
        ends, start = np.cumsum(pc.binary_length(batch.column("a")).to_numpy(zero_copy_only=False)), 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + SLICE_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def encode_texts(documents: DataFrame, sources: Sources, text: str = "text") -> DataFrame:
    """The rows with ids of both tokenizers (binary columns `a` and `b` of a struct `ids`) in place of their texts, as a table in the shared folder.

    A column that already has the name `ids` is left out.
    """
    rows = documents.select(_others(documents, "ids", text), F.col(text).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(sources)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            ids = tokenizers_of(shared.value).encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.StructArray.from_arrays(ids, ["a", "b"])], ["row", "ids"])

    schema = StructType([rows.schema["row"], *StructType.fromDDL("ids struct<a:binary,b:binary>").fields])
    return written(rows.mapInArrow(encoded, schema).select("row.*", "ids").drop(MARK), "pair-ids")


def count_pairs(encoded: DataFrame, sources: Sources) -> PairCounts:
    """How often each pair of ids is linked in all texts that `encode_texts` returned."""
    slots = PairSlots(tokenizers_of(sources).possible_pairs())
    shared = encoded.sparkSession.sparkContext.broadcast((sources, slots))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources, slots = shared.value
        tokenizers, total = tokenizers_of(sources), np.zeros(len(slots.keys), np.int64)
        for batch in _in_slices(batches):
            total += np.bincount(_links(slots, tokenizers.align(batch.column("a"), batch.column("b"))), minlength=len(total))
        if total.any():
            parts = [total[i : i + SLOTS_PER_ROW].tobytes() for i in range(0, len(total), SLOTS_PER_ROW)]
            yield pa.RecordBatch.from_pydict({"task": pa.array([TaskContext.get().partitionId()] * len(parts), pa.int32()), "part": pa.array(range(len(parts)), pa.int32()), "counts": pa.array(parts, pa.binary())})

    rows = summed(encoded.select("ids.*").mapInArrow(counted, "task int, part int, counts binary")).collect()
    counts = np.zeros(len(slots.keys), np.int64)
    for row in rows:  # one row for each part of a single vector
        counts[row.part * SLOTS_PER_ROW :][:SLOTS_PER_ROW] = np.frombuffer(row.counts, np.int64)
    return PairCounts(slots, counts)


def pair_table(spark: SparkSession, pairs: PairCounts) -> DataFrame:
    """a, b and n (how often they are linked) of all pairs that occur."""
    there = pairs.counts > 0
    keys = pairs.slots.keys[there]
    return spark.createDataFrame(pa.table({"a": keys >> 32, "b": keys & 0xFFFFFFFF, "n": pairs.counts[there]}))


def add_alignment(encoded: DataFrame, sources: Sources, pairs: PairCounts, to: str = "alignment") -> DataFrame:
    """Puts a struct in the place of `ids`: numbers of ids (n_a, n_b), groups and links, and what `pairs` says about the links.

    n_best: links whose count is the highest that their `b` has with any `a`. count_sum: the sum of the links' counts.
    groups: like `a1,a2|b1;a3|b2,b3`, empty for texts without tokens. Another column that has the name `to` is replaced.
    """
    best = np.zeros(int((pairs.slots.keys & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(best, pairs.slots.keys & 0xFFFFFFFF, pairs.counts)
    shared = encoded.sparkSession.sparkContext.broadcast((sources, pairs, best))
    rows = encoded.select(_others(encoded, "ids", to), "ids.a", "ids.b")
    schema = StructType([rows.schema["row"], *StructType.fromDDL(f"found struct<{FIELDS}>").fields])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources, (slots, counts), best = shared.value
        tokenizers = tokenizers_of(sources)
        for batch in _in_slices(batches):
            x = tokenizers.align(batch.column("a"), batch.column("b"))
            n = counts[_links(slots, x)]
            first = np.searchsorted(x.ends_a, x.first_a)
            links, totals, bests = np.diff(first), np.concatenate([[0], np.cumsum(n)]), np.concatenate([[0], np.cumsum(n == best[x.b[x.ends_b]])])
            values = [np.diff(x.first_a), np.diff(x.first_b), links, links, np.diff(bests[first]), np.diff(totals[first])]
            done = pa.StructArray.from_arrays([*map(pa.array, values), tokenizers.written_groups(x)], schema["found"].dataType.names)
            yield pa.RecordBatch.from_arrays([batch.column("row"), done], ["row", "found"])

    return rows.mapInArrow(aligned, schema).select("row.*", F.col("found").alias(to)).drop(MARK)


def alignment_report(spark: SparkSession, folder: str, sources: Sources | None = None) -> DataFrame:
    """For each document, how its tokens align and how usual its links are in all documents; groups as a digest, empty without tokens."""
    sources = sources or tokenizer_files()
    encoded = encode_texts(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), sources)
    found = add_alignment(encoded, sources, count_pairs(encoded, sources)).select("doc_id", "alignment.*")
    return found.withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
