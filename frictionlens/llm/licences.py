"""Finds licence notices in texts with a paragraph classifier that is trained here.

A paragraph is a line of text, or neighbouring lines over which a notice is wrapped. Its words and pairs of neighbouring words are hashed features
of a logistic regression over licence families and `unknown`. It is trained on the notices in
`TEMPLATES`, with words left out or added, against paragraphs of the corpus. The limit for a
family is calibrated on paragraphs that the training didn't see. A prediction counts only
if the paragraph also holds most of one of the family's notices, word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frictionlens.llm.texts import sliced, text_bytes, words_of

CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _creative_commons(short: str, long: str) -> tuple[str, ...]:
    """The notices of a Creative Commons licence in all its versions."""
    name = f"This work is licensed under a Creative Commons {long}"
    return (
        *(f"Licensed under CC {short} {v}." for v in CC_VERSIONS),
        *(f"SPDX-License-Identifier: CC-{short}-{v}" for v in CC_VERSIONS),
        *(f"{name} {v} {'International' if v == '4.0' else 'Unported' if v == '3.0' else 'Generic'} License." for v in CC_VERSIONS),
    )


#: Short notices by licence family, as projects and authors commonly write them, in the versions in use.
TEMPLATES = {
    "apache": (
        *(f"Licensed under the Apache License, Version {v}." for v in ("1.1", "2.0")),
        *(f"SPDX-License-Identifier: Apache-{v}" for v in ("1.0", "1.1", "2.0")),
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ),
    "bsd": (
        "Released under the BSD License.",
        *(f"Released under the BSD {n}-Clause License." for n in (2, 3, 4)),
        *(f"SPDX-License-Identifier: {v}" for v in ("0BSD", "BSD-1-Clause", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause")),
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ),
    "cc-by": _creative_commons("BY", "Attribution"),
    "cc-by-nc": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "cc-by-sa": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "gpl": (
        *(f"This work is licensed under the GNU General Public License, version {v}." for v in (1, 2, 3)),
        *(f"SPDX-License-Identifier: GPL-{v}.0{end}" for v in (1, 2, 3) for end in ("", "-only", "-or-later")),
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
    ),
    "mit": (
        "Released under the MIT License.",
        "SPDX-License-Identifier: MIT",
        "SPDX-License-Identifier: MIT-0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ),
    "mpl": (
        *(f"This Source Code Form is subject to the terms of the Mozilla Public License, v. {v}." for v in ("1.1", "2.0")),
        *(f"SPDX-License-Identifier: MPL-{v}" for v in ("1.0", "1.1", "2.0")),
    ),
    "proprietary": ("All rights reserved.", "Unauthorized copying of this file is strictly prohibited."),
}
FAMILIES = ("unknown", *sorted(TEMPLATES))
FEATURES = 1 << 15
#: Paragraphs of the corpus, at most, that stand for `unknown`; half of them calibrate the limits.
SAMPLED = 4000
VARIANTS, STEPS = 40, 60
CONFIRMED = 0.8  # share of a notice's words, with their order, that a paragraph has to hold
STRETCHED = 2  # a wrapped notice spans at most so many times its own words; comment marks can stand between them
_PAIR = np.uint64(0x9E3779B97F4A7C15)


class Paragraphs:
    """Features of all paragraphs of some texts: `weight[i]` of feature `feature[i]` in paragraph `owner[i]`."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = text_bytes(texts)
        words = words_of(data, offsets)
        breaks = np.union1d(np.flatnonzero(data == 10), offsets[1:-1])
        line = np.searchsorted(breaks, words.starts, "right")
        lines, self.first = np.unique(line, return_index=True)
        paragraph = np.searchsorted(lines, line)
        paired = paragraph[1:] == paragraph[:-1]
        pairs = (words.hashes[:-1] * _PAIR + words.hashes[1:])[paired]
        self.hashes, self.owner = np.concatenate([words.hashes, pairs]), np.concatenate([paragraph, paragraph[:-1][paired]])
        self.feature = (self.hashes >> np.uint64(40)).astype(np.int64) % FEATURES
        self.count = len(lines)
        last = np.append(self.first[1:], len(words.starts)) - 1
        self.start, self.end = words.starts[self.first], words.ends[last] if self.count else words.ends[:0]
        self.text = np.searchsorted(offsets, self.start, "right") - 1
        self.start, self.end = self.start - offsets[self.text], self.end - offsets[self.text]
        self.words, self.line, self.offsets = words, line, offsets

    def scores(self, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
        """Probability of each family by paragraph."""
        size = np.sqrt(np.maximum(np.bincount(self.owner, minlength=self.count), 1))[:, None]
        summed = np.stack([np.bincount(self.owner, w[self.feature], minlength=self.count) for w in weights], 1)
        logits = summed / size + bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def _variants(rng: np.random.Generator) -> tuple[list[str], list[int]]:
    """Each notice as it stands, and with some words left out or foreign words around it."""
    texts, labels = [], []
    for family, notices in TEMPLATES.items():
        for notice in notices:
            words = notice.split(" ")
            for i in range(VARIANTS):
                kept = [w for w in words if not i or len(words) < 4 or rng.random() > 0.1]
                around = [f"x{rng.integers(1e6)}" for _ in range(0 if i % 2 == 0 else rng.integers(1, 8))]
                texts.append(" ".join([*around[::2], *kept, *around[1::2]]))
                labels.append(FAMILIES.index(family))
    return texts, labels


def train(paragraphs: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights (family, feature), bias and the least probability of each family, from paragraphs without a licence."""
    rng = np.random.default_rng(3)
    texts, labels = _variants(rng)
    seen, unseen = paragraphs[::2], paragraphs[1::2]
    given = Paragraphs(pa.array([t.replace("\n", " ") or "-" for t in [*texts, *seen]]))
    target = np.zeros((given.count, len(FAMILIES)))
    target[np.arange(given.count), np.array([*labels, *[0] * len(seen)])[given.text]] = 1
    target_share = target / np.maximum(target.sum(0), 1) / len(FAMILIES)  # every family weighs the same
    size = 1 / np.sqrt(np.bincount(given.owner, minlength=given.count))[given.owner]
    weights, bias = np.zeros((len(FAMILIES), FEATURES)), np.zeros(len(FAMILIES))
    for _ in range(STEPS):
        error = target_share - given.scores(weights, bias) * target_share.sum(1, keepdims=True)
        weights += 100 * np.stack([np.bincount(given.feature, e[given.owner] * size, minlength=FEATURES) for e in error.T])
        bias += 3 * error.sum(0)
    limits = np.full(len(FAMILIES), 0.5)
    if unseen:
        limits = np.maximum(limits, Paragraphs(pa.array(unseen)).scores(weights, bias).max(0, initial=0))
    limits = np.minimum(limits, 0.9)
    limits[0] = 2
    return weights, bias, limits


def _parts(text: str) -> np.ndarray:
    return np.unique(Paragraphs(pa.array([text])).hashes)


class Notice(NamedTuple):
    """A notice's family, its distinct words and pairs of words together, the pairs alone, and its length in words."""

    family: int
    parts: np.ndarray
    pairs: np.ndarray
    length: int


def _notice(family: str, text: str) -> Notice:
    words = Paragraphs(pa.array([text])).words.hashes
    return Notice(FAMILIES.index(family), _parts(text), np.unique(words[:-1] * _PAIR + words[1:]), len(words))


def wrapped(p: Paragraphs, notices: list[Notice]) -> list[tuple[int, int, int]]:
    """Text, start and end (bytes of the text) of each run of words that holds most of a notice and goes over a line's end."""
    hashes, first = p.words.hashes, p.words.first
    pairs = hashes[:-1] * _PAIR + hashes[1:]
    known = np.unique(np.concatenate([n.pairs for n in notices]))
    hits = np.flatnonzero(known[np.minimum(np.searchsorted(known, pairs), len(known) - 1)] == pairs)
    owner = np.searchsorted(first, hits, "right") - 1
    hits, owner = hits[hits + 1 < first[owner + 1]], owner[hits + 1 < first[owner + 1]]
    found = set()
    for notice in notices:
        own = np.isin(pairs[hits], notice.pairs)
        at, text = hits[own], owner[own]
        stop = np.searchsorted(at, np.minimum(at + STRETCHED * notice.length, first[text + 1]))
        least = CONFIRMED * len(notice.parts) - (len(notice.parts) - len(notice.pairs))
        best: dict[int, tuple[float, int, int]] = {}  # by the run's last word, the fullest and then the shortest run
        for i in np.flatnonzero(stop - np.arange(len(at)) >= least).tolist():
            _, new = np.unique(pairs[at[i : stop[i]]], return_index=True)
            start, end = int(at[i]), int(at[i + new.max()]) + 1
            if p.line[start] != p.line[end]:
                held = np.isin(notice.parts, np.concatenate([hashes[start : end + 1], pairs[start:end]])).mean()
                if held >= CONFIRMED:
                    best[end] = max(best.get(end, (0.0, 0, 0)), (float(held), start, int(text[i])))
        for end, (_, start, i) in best.items():
            found.add((i, int(p.words.starts[start] - p.offsets[i]), int(p.words.ends[end] - p.offsets[i])))
    return sorted(found, key=lambda run: (run[0], run[1] - run[2], run[1]))


def find_licences(documents: DataFrame, text: str = "text", sampled: int = SAMPLED, to: str = "licences") -> DataFrame:
    """Adds the array `to` to each row: family, start and end (bytes of the text in UTF-8) and probability of each notice, in text order.

    A column that already has that name is replaced. Null and empty texts have none.
    """
    context = documents.sparkSession.sparkContext
    lines = documents.select(F.explode(F.split(F.col(text), "\n")).alias("line")).where(F.length("line") > 0)
    plain = lines.where(~F.col("line").rlike("(?i)licen[sc]e|copyright|rights reserved|prohibited"))
    share = min(1.0, 1.2 * sampled / max(1, plain.count()))
    chosen = plain.where(F.pmod(F.xxhash64("line"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(sampled)
    notices = [_notice(family, notice) for family, all_ in TEMPLATES.items() for notice in all_]
    shared = context.broadcast((*train(sorted(r[0] for r in chosen.collect())), notices))
    kept = documents.drop(to).withColumn(to, F.lit(None).cast("array<struct<family:string,start:int,end:int,probability:double>>"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias, limits, notices = shared.value
        for batch in sliced(batches, text):
            p = Paragraphs(batch.column(text))
            out: list[list[dict]] = [[] for _ in range(len(batch))]
            for i, family, probability in _judged(p, weights, bias, limits, notices):
                out[p.text[i]].append({"family": family, "start": int(p.start[i]), "end": int(p.end[i]), "probability": probability})
            runs = wrapped(p, notices)
            data, _ = text_bytes(batch.column(text))
            joined = Paragraphs(pa.array([data[p.offsets[i] + start : p.offsets[i] + end].tobytes().decode().replace("\n", " ") for i, start, end in runs], pa.string()))
            for k, family, probability in _judged(joined, weights, bias, limits, notices):
                i, start, end = runs[joined.text[k]]
                if not any(n["family"] == family and n["start"] < end and start < n["end"] for n in out[i]):
                    out[i].append({"family": family, "start": start, "end": end, "probability": probability})
            for all_ in out:
                all_.sort(key=lambda n: n["start"])
            at = batch.schema.get_field_index(to)
            yield batch.set_column(at, batch.schema.field(at), pa.array(out, batch.schema.field(at).type))

    return kept.mapInArrow(found, kept.schema)


def _judged(p: Paragraphs, weights: np.ndarray, bias: np.ndarray, limits: np.ndarray, notices: list[Notice]) -> Iterator[tuple[int, str, float]]:
    """Number, family and probability of each paragraph that is a licence notice."""
    scores = p.scores(weights, bias) if p.count else np.zeros((0, len(FAMILIES)))
    best = scores.argmax(1)
    chosen = np.flatnonzero(scores.max(1, initial=0) >= limits[best])
    for i, words in _by_owner(p, chosen):
        if any(n.family == best[i] and np.isin(n.parts, words).mean() >= CONFIRMED for n in notices):
            yield i, FAMILIES[best[i]], float(scores[i, best[i]])


def _by_owner(p: Paragraphs, chosen: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The features of each chosen paragraph."""
    at = np.flatnonzero(np.isin(p.owner, chosen))
    at = at[np.argsort(p.owner[at], kind="stable")]
    for i, start, end in zip(chosen.tolist(), np.searchsorted(p.owner[at], chosen), np.searchsorted(p.owner[at], chosen, "right"), strict=True):
        yield i, p.hashes[at[start:end]]


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """The licence families named in each document, and where."""
    found = find_licences(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", F.array_join(F.array_sort(F.array_distinct("licences.family")), ",").alias("families"), F.size("licences").cast("long").alias("n_notices"), "licences")
