"""Finds passages of test questions and answers inside documents with one Aho-Corasick automaton.

Texts are compared by their words: runs of letters, digits and characters outside
ASCII, with A-Z lower-cased. Every `window` consecutive words of an item are a pattern;
an item with fewer words is one pattern as a whole. Each document is scanned once for
all patterns, and a word inside any pattern's occurrence is hit.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frictionlens.llm.texts import WORD_BYTES, sliced

WINDOW = 13
#: Characters of patterns in one automaton, about 100 bytes of memory each. Larger sets
#: of items are scanned for in several passes over the same rows, one automaton at a time.
PATTERN_CHARS = 2_000_000
_SPACED = bytes(int(byte) or 0x20 for byte in WORD_BYTES)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_automata: dict[str, ahocorasick.Automaton] = {}

_SPANS = "array<struct<start:int,end:int>>"
PASSAGES = f"struct<n_words:long,n_hit:long,items:array<string>,spans:{_SPANS},hit:{_SPANS}>"


def words_in(text: str | bytes | None) -> list[bytes]:
    """The lower-cased words in UTF-8."""
    return (text.encode() if isinstance(text, str) else text or b"").translate(_SPACED).split()


def patterns_of(items: Iterator[tuple[object, str | None]], window: int = WINDOW) -> dict[str, set[str]]:
    """Item ids by pattern; a pattern's UTF-8 bytes stand as one character each, with a space around every word."""
    found: dict[str, set[str]] = defaultdict(set)
    for item, text in items:
        words = words_in(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            found[f" {b' '.join(words[start : start + window]).decode('latin-1')} "].add(str(item))
    return dict(found)


def blocks_of(patterns: dict[str, set[str]], most: int = PATTERN_CHARS) -> list[dict[str, list[str]]]:
    """The patterns in groups of at most `most` characters, or of one pattern."""
    blocks: list[dict[str, list[str]]] = [{}]
    size = 0
    for pattern in sorted(patterns):
        if blocks[-1] and size + len(pattern) > most:
            blocks.append({})
            size = 0
        blocks[-1][pattern] = sorted(patterns[pattern])
        size += len(pattern)
    return blocks


def automaton_of(name: str, patterns: dict[str, list[str]]) -> ahocorasick.Automaton:
    """Built once in each Python worker, which keeps only the latest few."""
    if name not in _automata:
        while len(_automata) >= 2:
            _automata.pop(next(iter(_automata)))
        automaton = ahocorasick.Automaton()
        for pattern, items in patterns.items():
            automaton.add_word(pattern, (pattern.count(" ") - 1, items))
        if patterns:
            automaton.make_automaton()
        _automata[name] = automaton
    return _automata[name]


def scan(automaton: ahocorasick.Automaton, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
    """Merged spans of hit words, as positions among the document's words, and the items whose patterns occur."""
    text = f" {b' '.join(words).decode('latin-1')} "
    spans: list[tuple[int, int]] = []
    items: set[str] = set()
    at = word = 0  # `word` words end before character `at`
    for end, (count, found) in automaton.iter(text) if len(automaton) else ():
        word += text.count(" ", at, end)
        at = end
        items.update(found)
        start = word - count
        while spans and spans[-1][1] >= start:
            start = min(start, spans.pop()[0])
        spans.append((start, word))
    return spans, items


def original_spans(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in characters of the original text."""
    if not spans:
        return []
    places = [m.span() for m in _WORD.finditer(text)]
    return [(places[start][0], places[end - 1][1]) for start, end in spans]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = WINDOW, pattern_chars: int = PATTERN_CHARS, to: str = "passages") -> DataFrame:
    """Adds the struct `to` to each row: n_words, n_hit, items (ids as sorted text) and spans (characters of the original text).

    A column that already has that name is replaced. Null and empty texts have no words
    and no hits; items with null id or without words are left out; equal items count as one id each.
    The benchmark is a stated set that the driver reads; its size decides only the number of passes.
    """
    context = documents.sparkSession.sparkContext
    rows = benchmark.where(F.col(item).isNotNull()).select(item, item_text).toLocalIterator()
    blocks = blocks_of(patterns_of(((r[0], r[1]) for r in rows), window), pattern_chars)
    found = documents.drop(to).withColumn(to, F.lit(None).cast(PASSAGES))
    schema = found.schema
    for block in blocks:
        shared = context.broadcast(block)
        name = hashlib.sha256(repr(list(block.items())).encode()).hexdigest()

        def passages(batches: Iterator[pa.RecordBatch], shared=shared, name=name) -> Iterator[pa.RecordBatch]:
            for batch in sliced(batches, text):
                automaton = automaton_of(name, shared.value)
                at, out = batch.schema.get_field_index(to), []
                before = batch.column(at).to_pylist() if batch.column(at).null_count < len(batch) else [None] * len(batch)
                for one, old in zip(batch.column(text).cast(pa.binary()), before, strict=True):
                    one = one.as_py() or b""
                    words = words_in(one)
                    hit, items = scan(automaton, words)
                    if old:
                        hit, items = _merged([*hit, *((s["start"], s["end"]) for s in old["hit"])]), items | set(old["items"])
                    pair = lambda spans: [{"start": a, "end": b} for a, b in spans]
                    out.append({"n_words": len(words), "n_hit": sum(b - a for a, b in hit), "items": sorted(items), "spans": pair(original_spans(one.decode(), hit)), "hit": pair(hit)})
                yield batch.set_column(at, batch.schema.field(at), pa.array(out, batch.schema.field(at).type))

        found = found.mapInArrow(passages, schema)
    return found


def is_contaminated(passages: str = "passages") -> Column:
    """At least one word in twenty is hit."""
    return (F.col(f"{passages}.n_hit") > 0) & (20 * F.col(f"{passages}.n_hit") >= F.col(f"{passages}.n_words"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words, hit words and benchmark items found in each document, and whether it counts as contaminated."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_passages(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    items = F.col("passages.items")
    return found.select(
        "doc_id", "passages.n_words", "passages.n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
        F.col("passages.spans").alias("spans"),
    )
