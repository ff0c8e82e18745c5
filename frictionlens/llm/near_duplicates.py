"""Groups documents that are copies or near copies, by Order MinHash and alignment.

Equal texts are one text from the start. Each text's shingles (five consecutive words) are
numbered by occurrence. A sketch takes the few shingles with the smallest hashes and keeps
them in text order, so two texts share a sketch only if they share those passages in the same
order. Texts that share a sketch are candidates, and an alignment of their shingles decides:
the similarity is the number of shingles that are aligned in order within a band, divided by all
shingles of both, and has to reach the threshold.

A sketch can be shared by very many texts. So texts aren't compared with each other at once, but in turns, with a
few leaders of the sketch that change from turn to turn. Texts that are linked already, also through others, aren't
compared again. That links a large group of near copies with a few pairs for each text. When leaders find
little more, all texts that share a sketch and are still apart are compared with each other, except where their
sizes or their marks (a bit for each of many groups of shingles) prove that they can't be similar.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from frictionlens.llm.tables import written
from frictionlens.llm.texts import Words, mixed, sliced, text_bytes, words_of

SHINGLE, THRESHOLD = 5, 0.8
#: Two texts of similarity s share one sketch with a chance of about s ** MINIMA: at 0.8, all are missed one time in 100,000.
SKETCHES, MINIMA = 16, 3
#: 64-bit words of a text's marks. Marks tell texts apart well up to about twice as many shingles as there are bits.
MARK_WORDS = 16
#: Texts of a sketch that all others are compared with in one turn.
LEADERS = 8
#: Leaders go on while more than this share of the compared pairs is similar, and more than this share of the best turn's links is found.
WORTHWHILE = 0.1
#: Texts of a sketch, about, that one task compares with as many others. Larger sketches are dealt to several tasks.
PART = 500
_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, SKETCHES, dtype=np.uint64)


def _joined(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each `size` consecutive ones."""
    out = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(out)]
    return mixed(out)


def shingles_of(words: Words) -> list[np.ndarray]:
    """The occurrence-labelled shingle hashes of each text, in order; a text with fewer words is one shingle."""
    whole, out = _joined(words.hashes, SHINGLE), []
    for start, end in zip(words.first.tolist(), words.first[1:].tolist(), strict=False):
        short = end - start < SHINGLE
        own = _joined(words.hashes[start:end], end - start) if short and end > start else whole[start : max(start, end - SHINGLE + 1)]
        ranked = np.sort(own)
        if (ranked[1:] == ranked[:-1]).any():
            order = np.argsort(own, kind="stable")
            count = np.empty(len(own), np.uint64)
            count[order] = np.arange(len(own)) - np.searchsorted(ranked, ranked)
            own = np.where(count > 0, mixed(own + count * np.uint64(0xC2B2AE3D27D4EB4F)), own)
        out.append(own)
    return out


def sketches_of(shingles: np.ndarray) -> np.ndarray:
    """One hash for each sketch: its smallest shingles, in text order."""
    hashes = (shingles ^ _SEEDS[:, None]) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    size = min(MINIMA, len(shingles))
    sketch, at = np.nonzero(hashes <= np.uint64(min(1.0, 16 / len(shingles)) * (2**64 - 2**11)))  # about 16 of each
    if np.bincount(sketch, minlength=SKETCHES).min() < size:
        sketch, at = np.nonzero(np.ones_like(hashes, bool))
    order = np.lexsort((hashes[sketch, at], sketch))
    first = np.searchsorted(sketch, np.arange(SKETCHES))
    least = np.sort(at[order[first[:, None] + np.arange(size)]], 1)
    out = np.zeros(SKETCHES, np.uint64)
    for place in least.T:
        out = out * np.uint64(0x9E3779B97F4A7C15) + shingles[place]
    return mixed(out)


def marks_of(shingles: np.ndarray) -> np.ndarray:
    """A row of bits, each telling whether an odd number of the text's shingles falls on it."""
    size = 64 * MARK_WORDS
    odd = np.bincount((shingles % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray, threshold: float = THRESHOLD) -> float:
    """Aligned shingles by all shingles of both texts; 0 where it is below the threshold.

    Labelled shingles are distinct within a text, so the longest common subsequence is the longest
    rising run of positions. Similar texts can't shift passages further than the band.
    """
    if min(len(a), len(b)) < threshold * max(len(a), len(b)):
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= (1 - threshold) / (1 + threshold) * (len(a) + len(b)) + 1
    j = j[near][np.argsort(i[near])]
    aligned = len(j)
    if aligned < threshold * (len(a) + len(b) - aligned):
        return 0.0
    if (j[1:] < j[:-1]).any():
        tails: list[int] = []
        for x in j.tolist():
            at = bisect_left(tails, x)
            tails[at : at + 1] = [x]
        aligned = len(tails)
    found = aligned / (len(a) + len(b) - aligned)
    return found if found >= threshold else 0.0


def sketch_rows(texts: DataFrame) -> DataFrame:
    """id, size (number of shingles), marks and sketches (a hash each) of each text (id, text) that has a word."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            words = words_of(*text_bytes(batch.column("text")))
            ids = batch.column("id").filter(pa.array(np.diff(words.first) > 0))
            shingles = [x for x in shingles_of(words) if len(x)]
            if shingles:
                marks, hashes = ([f(x).view(np.int64) for x in shingles] for f in (marks_of, sketches_of))
                columns = [ids, pa.array([len(x) for x in shingles], pa.int32()), pa.array(marks, pa.list_(pa.int64())), pa.array(hashes, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "size", "marks", "sketches"])

    return texts.select("id", "text").mapInArrow(sketched, "id binary, size int, marks array<long>, sketches array<long>")


def shared_sketches(sketches: DataFrame) -> DataFrame:
    """sketch (number), hash, id and size of each text with a sketch that another text has too."""
    rows = sketches.select(F.posexplode("sketches").alias("sketch", "hash"), "id", "size")
    return rows.join(rows.groupBy("sketch", "hash").agg(F.count("*").alias("n")).where("n > 1").drop("n"), ["sketch", "hash"])


def _with_roots(members: DataFrame, roots: DataFrame | None) -> DataFrame:
    """A text that has no link yet is its own root."""
    return members.withColumn("root", F.col("id")) if roots is None else members.join(roots, "id", "left").select("sketch", "hash", "id", "size", F.coalesce("root", "id").alias("root"))


def _in_reach(a: str, b: str, threshold: float) -> Column:
    """False only for two texts that can't be similar: their sizes are too far apart, or too many of their marks differ.

    A mark differs only if a shingle on it is in one of the texts alone, so no more marks than shingles differ.
    """
    sizes = F.col(f"{a}.size"), F.col(f"{b}.size")
    differing = reduce(add, (F.bit_count(F.col(f"{a}.marks")[i].bitwiseXOR(F.col(f"{b}.marks")[i])) for i in range(MARK_WORDS)))
    most = (sizes[0] + sizes[1]) * F.lit((1 - threshold) / (1 + threshold)) + F.lit(1e-6)
    return (F.least(*sizes) >= F.greatest(*sizes) * F.lit(threshold)) & (differing <= most)


def led_pairs(members: DataFrame, sketches: DataFrame, roots: DataFrame | None = None, turn: int = 0, threshold: float = THRESHOLD) -> DataFrame:
    """Distinct pairs a < b of each text and leaders of its sketches, if they aren't linked yet and can be similar.

    Each text meets LEADERS others at most, however many sketches it shares.
    """
    rows = _with_roots(members, roots)
    order = [F.xxhash64("id", F.lit(turn * LEADERS + k)) for k in range(LEADERS)]
    leaders = rows.groupBy("sketch", "hash").agg(F.array(*[F.min(F.struct(o.alias("order"), "id", "root", "size")) for o in order]).alias("leaders"), F.min("root").alias("least"), F.max("root").alias("most"))
    led = rows.join(leaders.where("least != most"), ["sketch", "hash"])
    near = lambda x: (x["root"] != F.col("root")) & (F.least(x["size"], "size") >= F.greatest(x["size"], "size") * F.lit(threshold))
    met = [F.min(F.when(near(x), x)) for x in (F.col("leaders")[k] for k in range(LEADERS))]
    led = led.groupBy("id").agg(F.array_compact(F.array(*met)).alias("leaders")).select("id", F.explode("leaders").alias("leader"))
    pairs = led.select(F.least("id", "leader.id").alias("a"), F.greatest("id", "leader.id").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("id").alias(side), F.struct("size", "marks").alias(f"of_{side}")), side)
    return pairs.where(_in_reach("of_a", "of_b", threshold)).select("a", "b")


def pairs_apart(members: DataFrame, sketches: DataFrame, roots: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Distinct pairs a < b of all texts that share a sketch, aren't linked yet and can be similar.

    A sketch of many texts is cut into parts, and each part meets each.
    """
    rows = _with_roots(members, roots)
    apart = rows.groupBy("sketch", "hash").agg(F.count("*").alias("n"), F.min("root").alias("least"), F.max("root").alias("most"))
    apart = apart.where("least != most").select("sketch", "hash", F.ceil(F.col("n") / PART).alias("parts"))
    left = rows.drop("size").join(apart, ["sketch", "hash"]).join(sketches.select("id", "size", "marks"), "id")
    left = left.select("sketch", "hash", F.struct("id", "root", "size", "marks").alias("one"), F.pmod(F.xxhash64("id"), "parts").alias("own"), "parts")
    left = left.withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    one = left.select("sketch", "hash", F.col("own").alias("part"), F.col("met").alias("other_part"), "one")
    other = left.select("sketch", "hash", F.col("met").alias("part"), F.col("own").alias("other_part"), F.col("one").alias("other"))
    pairs = one.join(other, ["sketch", "hash", "part", "other_part"]).where("one.root < other.root").where(_in_reach("one", "other", threshold))
    return pairs.select(F.least("one.id", "other.id").alias("a"), F.greatest("one.id", "other.id").alias("b")).distinct()


def similar_pairs(pairs: DataFrame, texts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The pairs whose similarity reaches the threshold. `texts` has one row for each id."""

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(sliced(batches, "text_a"), "text_b"):
            a, b = (shingles_of(words_of(*text_bytes(batch.column(c)))) for c in ("text_a", "text_b"))
            alike = pa.array([similarity(*pair, threshold) > 0 for pair in zip(a, b, strict=True)], pa.bool_())
            yield batch.select(["a", "b"]).filter(alike)

    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.mapInArrow(verified, "a binary, b binary")


def components(links: DataFrame) -> DataFrame:
    """id and root (the least id) of every text that has a link, by alternating large-star and small-star steps.

    Each step points texts at the least neighbour of a neighbour, so their number is about the logarithm of a
    group's width. Every step's result is written to the shared folder.
    """
    edges, state = links.select(F.col("b").alias("id"), F.col("a").alias("root")), None
    while True:
        both = edges.union(edges.select("root", "id"))
        least = both.groupBy("id").agg(F.min("root").alias("least")).select("id", F.least("id", "least").alias("least"))
        large = both.where("root > id").join(least, "id").select(F.col("root").alias("id"), F.col("least").alias("root")).distinct()
        least = large.groupBy("id").agg(F.min("root").alias("least"))
        small = large.join(least, "id").where("root != least").select(F.col("root").alias("id"), F.col("least").alias("root"))
        edges = written(small.union(least).distinct(), "groups")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now


def between_roots(links: DataFrame, roots: DataFrame) -> DataFrame:
    """The links a < b between the roots of linked texts, each once, however many of their texts are similar."""
    for side in ("a", "b"):
        above = roots.select(F.col("id").alias(side), "root")
        links = links.join(above, side, "left").withColumn(side, F.coalesce("root", side)).drop("root")
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def linked(roots: DataFrame | None, links: DataFrame) -> DataFrame:
    """id and root of every text that has a link, when `links` come to those that gave `roots`."""
    if roots is None:
        return components(links)
    tops = components(between_roots(links, roots)).select(F.col("id").alias("root"), F.col("root").alias("top"))
    before = roots.join(tops, "root", "left").select("id", F.coalesce("top", "root").alias("root"))
    alone = tops.join(roots.select(F.col("id").alias("root")), "root", "left_anti")
    return written(before.union(alone.select("root", "top")), "groups")


def groups_of(sketches: DataFrame, members: DataFrame, texts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """id and root (the least id of its group) of every text that is similar to another one, also through others."""
    roots, turn, best = None, 0, 0
    while True:
        pairs = written(led_pairs(members, sketches, roots, turn, threshold), "pairs")
        links = written(similar_pairs(pairs, texts, threshold), "links")
        compared, similar = pairs.count(), links.count()
        best = max(best, similar)
        if roots is None:
            roots = linked(None, links)
        elif similar > WORTHWHILE * max(compared, best):
            roots = linked(roots, links)
        else:
            last = written(similar_pairs(pairs_apart(members, sketches, roots, threshold), texts, threshold), "links")
            return linked(roots, links.union(last))
        turn += 1


def classes_of(documents: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row for each row of `documents`: row (its place), key, class_id, class_size and kept.

    `class_id` is the least key in the class, null only if all are, and `kept` is true for the first row with
    that key. Null and empty texts are classes of their own, as are texts without a near copy. `row` is what
    monotonically_increasing_id gives; `documents` has to give the same rows in the same order each time, as
    a table read from files does.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    digest = F.when(F.length("text") > 0, F.unhex(F.md5("text"))).otherwise(F.encode(F.concat(F.lit("row"), F.col("row")), "utf-8"))
    places = written(rows.select("row", "key", digest.alias("id")), "places")
    sketches = written(sketch_rows(rows.where(F.length("text") > 0).select(digest.alias("id"), "text")).dropDuplicates(["id"]), "sketches")
    members = written(shared_sketches(sketches), "members")
    # Only texts that share a sketch with another one are ever compared; one row of each is set aside.
    first = places.groupBy("id").agg(F.min("row").alias("row")).join(members.select("id").distinct(), "id")
    texts = written(rows.select("row", "text").join(first, "row").select("id", "text"), "texts")
    roots = groups_of(sketches, members, texts, threshold)
    placed = places.join(roots, "id", "left").select("row", "key", F.coalesce("root", "id").alias("root"))
    best = F.min(F.struct(F.col("key").isNull(), "key", "row")).alias("first")
    classes = placed.groupBy("root").agg(best, F.count("*").alias("class_size"))
    return placed.join(classes, "root").select("row", "key", F.col("first.key").alias("class_id"), "class_size", (F.col("row") == F.col("first.row")).alias("kept"))


def without_near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `documents` that `classes_of` keeps, one of each class, with their columns."""
    gone = written(classes_of(documents, key, text, threshold).where(~F.col("kept")).select("row"), "gone")
    numbered = documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"))
    return numbered.join(gone, "row", "left_anti").select("document.*")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to, the class's size, and whether the document stays."""
    classes = classes_of(spark.read.parquet(f"{folder}/documents.parquet"))
    return classes.select(F.col("key").alias("doc_id"), "class_id", "class_size", "kept")
