"""Encodes texts with a word-based BPE tokenizer by way of a table of distinct words.

Texts are split as the tokenizer splits them, by arrays over their characters. Each
distinct word is encoded once; the ids are joined back to the words' positions, block of
texts by block. Decoding looks each id up in the table of pieces.

For tokenizers of the `tokenizers` library whose normalizer is NFC with lower case, whose
words end in a suffix, and whose split pattern is that of `CONTRACTIONS`, letters, single
digits and other characters.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer, normalizers

from frictionlens.llm.texts import free_name, run_hashes, sliced

#: Words of their own right after a break: an apostrophe and these letters.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
SPACE, LETTER, DIGIT, OTHER, UNSEEN = range(5)
_ENCODED_AT_ONCE = 4096
_TEXTS_AT_ONCE = 500
#: Characters of text whose distinct words share one table. It bounds what the task that joins ids back holds.
BLOCK_CHARS = 32_000_000
SLICE = 400_000  # bytes of text split at once, so that its arrays stay in the processor's cache


class Split(NamedTuple):
    """Characters of all texts as code points, and by word its hash, start and end; text `i` has words `first[i]` to `first[i + 1]`."""

    chars: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def word(self, i: int) -> str:
        return self.chars[self.starts[i] : self.ends[i]].tobytes().decode("utf-32-le")


class WordTokenizer:
    """One in each Python process, made from the text of a tokenizer file."""

    def __init__(self, source: str) -> None:
        self.whole = Tokenizer.from_str(source)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.plain = Tokenizer.from_str(source)  # for words, which are normalized already
        self.plain.normalizer = normalizers.Sequence([])
        size = self.whole.get_vocab_size()
        self.pieces = np.array([self.whole.id_to_token(i) or "" for i in range(size)], object)
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        suffix = json.loads(source)["model"].get("end_of_word_suffix") or ""
        special = {t.content for t in self.whole.get_added_tokens_decoder().values()}
        self.ends_word = np.array([p in special or p.endswith(suffix) for p in self.pieces])
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.kinds = np.full(0x110000, UNSEEN, np.uint8)

    def kinds_of(self, chars: np.ndarray) -> np.ndarray:
        """The tokenizer's own view of each character: how it splits it from a letter before and from itself."""
        kinds = self.kinds[chars]
        if (new := np.unique(chars[kinds == UNSEEN])).size:
            found: dict[int, list[int]] = {}
            probe = "".join(f"a{c}{c}\n" for c in new.tobytes().decode("utf-32-le"))
            for _, (start, end) in self.plain.pre_tokenizer.pre_tokenize_str(probe):
                found.setdefault(start // 4, []).append(end - start)
            self.kinds[new] = [{(3,): LETTER, (1, 1, 1): DIGIT, (1, 2): OTHER}.get(tuple(found[i]), SPACE) for i in range(len(new))]
            kinds = self.kinds[chars]
        return kinds

    def normal(self, text: str) -> str:
        if text.isascii():
            return text.lower()
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def split(self, texts: list[str | None]) -> Split:
        """All words. A special token inside a text is a word, with all its characters."""
        parts: list[str] = []
        marks: list[tuple[int, int]] = []
        offsets, at = [0], 0
        for text in texts:
            pieces = self.special.split(text or "") if self.special and "<" in (text or "") else [text or ""]
            for i, piece in enumerate(pieces):
                piece = piece if i % 2 else self.normal(piece)
                if i % 2:
                    marks.append((at, at + len(piece)))
                parts.append(piece)
                at += len(piece)
            parts.append("\n")
            at += 1
            offsets.append(at)
        chars = np.frombuffer("".join(parts).encode("utf-32-le", "replace"), np.uint32)
        kinds = self.kinds_of(chars)
        begins = np.ones(len(chars), bool)
        begins[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
        for start, end in marks:
            kinds[start:end] = OTHER
            begins[start : end + 1] = False
            begins[[start, end]] = True
        self._contract(chars, kinds, begins)
        edges = np.flatnonzero(begins)
        ends = np.append(edges[1:], len(chars))
        there = kinds[edges] != SPACE
        starts, ends = edges[there], ends[there]
        return Split(chars, run_hashes(chars.astype(np.uint64) + np.uint64(1), starts, ends), starts, ends, np.searchsorted(starts, offsets))

    @staticmethod
    def _contract(chars: np.ndarray, kinds: np.ndarray, begins: np.ndarray) -> None:
        """Moves the break after a lone apostrophe to the end of the contraction that it begins."""
        alone = np.flatnonzero((chars[:-1] == ord("'")) & begins[:-1] & begins[1:] & (kinds[1:] == LETTER))
        for i in alone:
            after = chars[i + 1 : i + 3].tobytes().decode("utf-32-le")
            if found := next((c for c in CONTRACTIONS if after.startswith(c)), None):
                begins[i + 1] = False
                end = i + 1 + len(found)
                begins[end] |= kinds[end] == LETTER

    def encode(self, words: list[str]) -> list[np.ndarray]:
        """The ids of each word."""
        out: list[np.ndarray] = []
        for start in range(0, len(words), _ENCODED_AT_ONCE):
            part = words[start : start + _ENCODED_AT_ONCE]
            ids = np.array(self.plain.encode("\n".join(part), add_special_tokens=False).ids, np.int32)
            out += np.split(ids, np.flatnonzero(self.ends_word[ids])[:-1] + 1)
        assert len(out) == len(words), "a word has no end in the vocabulary"
        return out


@cache
def tokenizer_of(source: str) -> WordTokenizer:
    return WordTokenizer(source)


def tokenizer_source(path: str | None = None) -> str:
    """The text of a tokenizer file, `word_bpe_49k.json` in the folder that TOKENIZER_DIR names by default."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _blocks(batches: Iterator[pa.RecordBatch], source: str, block_chars: int) -> Iterator[tuple[int, pa.RecordBatch, list[str], int, list[np.ndarray]]]:
    """For each slice of rows: its block, the rows, the block's new words with the place of the first, and each text's places.

    The same rows in the same order always get the same blocks and places.
    """
    tokenizer, part = tokenizer_of(source), TaskContext.get().partitionId()
    places: dict[int, int] = {}
    block, chars = part << 24, 0
    for batch in sliced(batches, "text", SLICE):
        split = tokenizer.split(batch.column("text").to_pylist())
        if places and chars + len(split.chars) > block_chars:
            block, chars = block + 1, 0
            places.clear()
        chars += len(split.chars)
        hashes, at, back = np.unique(split.hashes, return_index=True, return_inverse=True)
        before = len(places)
        own = np.array([places.setdefault(h, len(places)) for h in hashes.tolist()], np.uint32)
        new = own >= before
        words = [split.word(i) for i in at[new].tolist()]
        yield block, batch, words, before, np.split(own[back], split.first[1:-1])


def encode_texts(documents: DataFrame, source: str, text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Adds `ids` (array<int>) and `decoded` (what the tokenizer decodes them to) to each row, in place of its text.

    Null and empty texts have no ids and decode to an empty text. Columns that are already named
    `ids` or `decoded` are replaced. `documents` is read twice and has to give the same rows in the
    same order each time, as a table read from files does; write other data out first.
    """
    mark = free_name(documents, "mark")  # a struct needs a field, even if there is no other column
    others = [f"`{c}`" for c in documents.drop("ids", "decoded", text).columns]
    rows = documents.select(F.struct(F.lit(True).alias(mark), *others).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def new_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, words, first, _ in _blocks(batches, source, block_chars):
            yield pa.RecordBatch.from_pydict({"block": np.full(len(words), block), "place": np.arange(first, first + len(words), dtype=np.int32), "word": pa.array(words, pa.string())})

    def text_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, batch, _, _, places in _blocks(batches, source, block_chars):
            packed = pa.array([pack(p) for p in places], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(batch), block)), batch.column("row"), packed], ["block", "row", "places"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(source)
        for batch in batches:
            words = batch.column("word").dictionary_encode()
            ids = pa.array([x.astype(tokenizer.dtype).tobytes() for x in tokenizer.encode(words.dictionary.to_pylist())], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("place"), ids.take(words.indices)], ["block", "place", "ids"])

    # Equal words lie next to each other, so each is encoded once, for all blocks that hold it.
    words = rows.select("text").mapInArrow(new_words, "block long, place int, word string")
    table = words.repartition("word").sortWithinPartitions("word").mapInArrow(encoded, "block long, place int, ids binary")
    texts = rows.mapInArrow(text_places, StructType([StructField("block", LongType()), rows.schema["row"], StructField("places", BinaryType())]))
    schema = StructType([rows.schema["row"], *StructType.fromDDL("ids array<int>, decoded string").fields])

    def joined(texts: pa.Table, table: pa.Table) -> pa.Table:
        tokenizer = tokenizer_of(source)
        by_place = table.column("ids").take(pa.array(np.argsort(table.column("place").to_numpy()))).combine_chunks()
        length = pc.binary_length(by_place).to_numpy(zero_copy_only=False) // tokenizer.dtype.itemsize
        flat = np.frombuffer(b"".join(by_place.to_pylist()), tokenizer.dtype)
        end = np.cumsum(length, dtype=np.int64)
        pieces = [" ".join(tokenizer.pieces[flat[b - n : b]]) for b, n in zip(end.tolist(), length.tolist(), strict=True)]
        done = [pa.table({"row": texts.column("row").slice(0, 0), "ids": pa.array([], pa.list_(pa.int32())), "decoded": pa.array([], pa.string())})]
        for start in range(0, len(texts), _TEXTS_AT_ONCE):
            part = texts.slice(start, _TEXTS_AT_ONCE)
            places = [unpack(x) for x in part.column("places").to_pylist()]
            ids = [flat[spread(end[p] - length[p], length[p])] for p in places]
            offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            decoded = pa.array([" ".join([pieces[i] for i in p.tolist()]) for p in places], pa.string())
            done.append(pa.table({"row": part.column("row"), "ids": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids).astype(np.int32))), "decoded": decoded}))
        return pa.concat_tables(done)

    done = texts.groupBy("block").cogroup(table.groupBy("block")).applyInArrow(joined, schema)
    return done.select("row.*", "ids", "decoded").drop(mark)


def pack(places: np.ndarray) -> bytes:
    """Places in few bytes: the lowest byte of each, then the next one of each and so on, compressed."""
    return zstandard.compress(places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def encoding_report(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Number and digest of each document's ids, and the digest of what they decode to."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    done = encode_texts(documents, tokenizer_source(tokenizer))
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
