"""Allow and block rules for URLs, matched by a trie over reversed host labels and path segments.

A rule `(host, path, verdict)` fits its host and all subdomains if the URL's path
starts with the rule's path. Of all rules that fit, the one with the most host
labels wins, then the one with the longest path; of an allow and a block rule for
the same place the block rule wins. URLs that no rule fits get `default`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Rules in one trie. More rules make further tries, each sent to the executors by itself.
RULES_PER_TRIE = 200_000
PATHS, TAILS = "/", ""  # keys that no host label and no path segment can have

CRAWL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


class Fit(NamedTuple):
    """Compares as precedence does."""

    labels: int
    length: int
    blocks: bool
    rule: str


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?`, `#` or end, A-Z lower-cased; empty for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or end; empty for null."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def labels_of(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []


def build_trie(rules: Sequence[tuple[str, str, str]]) -> dict:
    """Host labels lead to a node; its `PATHS` entry leads on by whole path segments, whose `TAILS` hold the last, open segment."""
    trie: dict = {}
    for host, path, verdict in rules:
        host = host.translate(str.maketrans(UPPER, LOWER))
        node = trie
        for label in labels_of(host):
            node = node.setdefault(label, {})
        node = node.setdefault(PATHS, {})
        *whole, tail = path.split("/")
        for segment in whole:
            node = node.setdefault(segment + "/", {})
        fit = Fit(len(labels_of(host)), len(path), verdict == "block", host + path)
        tails = node.setdefault(TAILS, {})
        tails[tail] = max(fit, tails.get(tail, fit))
    return trie


def longest_fit(trie: dict, host: str, path: str) -> Fit | None:
    """The rule with the highest precedence for one URL."""
    best, node, segments = None, trie, path.split("/")
    for label in [None, *labels_of(host)]:
        node = node if label is None else node.get(label)
        if node is None:
            break
        at = node.get(PATHS)
        for i, segment in enumerate(segments):
            if at is None:
                break
            for tail, fit in at.get(TAILS, {}).items():
                if segment.startswith(tail) and (best is None or fit > best):
                    best = fit
            at = at.get(segment + "/") if i < len(segments) - 1 else None
    return best


def fit_by(trie: Broadcast) -> Callable[..., Column]:
    """A column function of host and path that returns the fields of the best `Fit`, all null where no rule fits."""

    @F.pandas_udf("labels int, length int, blocks boolean, rule string")
    def fit(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [longest_fit(trie.value, h, p) or (None,) * 4 for h, p in zip(hosts, paths, strict=True)]
        return pd.DataFrame(found, columns=["labels", "length", "blocks", "rule"]).astype({"labels": "Int32", "length": "Int32", "blocks": "boolean", "rule": "object"})

    return fit


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], default: str = "allow", key: str = "page_id", url: str = "url") -> DataFrame:
    """`key`, host, path, rule and verdict of each row; rule is null where `default` decides.

    Null URLs and those without `://` have an empty host and path, which only a rule for
    every host can fit. Repeated rows stay; other columns are left out.
    """
    spark = pages.sparkSession
    judged = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    fits = [fit_by(spark.sparkContext.broadcast(build_trie(rules[start : start + RULES_PER_TRIE])))("host", "path") for start in range(0, len(rules), RULES_PER_TRIE)]
    nothing = F.lit(None).cast("struct<labels:int,length:int,blocks:boolean,rule:string>")
    judged = judged.withColumn("fit", F.array_max(F.array(nothing, *fits)))
    verdict = F.when(F.col("fit.rule").isNull(), F.lit(default)).when(F.col("fit.blocks"), "block").otherwise("allow")
    return judged.select(key, "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"))


def crawl_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judges every crawled page by `CRAWL_RULES`."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), CRAWL_RULES)
