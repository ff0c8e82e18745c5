"""Prepares a document corpus for training a language model, stage by stage.

Each stage takes what its predecessor kept, and its result is written and read again before the
next one begins. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frictionlens.llm import contamination, languages, near_duplicates, secrets, word_bpe
from frictionlens.llm.texts import free_name
from frictionlens.session import checkpoint_root


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without a language: null texts and those without a letter. A missing label becomes the language found."""
    to = free_name(docs, "language")
    found = languages.add_languages(docs, languages.learn(docs), to=to)
    return found.where(F.col(f"{to}.lang") != languages.UNKNOWN).withColumn("lang", F.coalesce("lang", f"{to}.lang")).drop(to)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_duplicates.without_near_copies(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text."""
    to = free_name(docs, "passages")
    found = contamination.find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), to=to)
    return found.where(~contamination.is_contaminated(to)).drop(to)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in texts by a mark; `n_chars` follows where the text changed."""
    to = free_name(docs, "secrets")
    found = secrets.find_secrets(docs, to=to)
    cleaned = found.withColumn("text", secrets.redacted(F.col("text"), F.col(to)))
    changed = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", F.when(F.size(to) > 0, changed).otherwise(F.col("n_chars"))).drop(to)


#: Characters of text that one task of the last stage holds at once; fewer than the encoder's own choice, since texts are carried along.
BLOCK_CHARS = 8_000_000


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts token ids, and the text that they decode to, in the place of each text."""
    return word_bpe.encode_texts(docs, word_bpe.tokenizer_source(), block_chars=BLOCK_CHARS)


STAGES = [
    ("known language", known_language),
    ("one of each near copy", one_of_each),
    ("free of benchmarks", free_of_benchmarks),
    ("without secrets", without_secrets),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result lies in the session's shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
