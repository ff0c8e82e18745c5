"""Shared building blocks of the named plans: inputs, lexicon, candidates, metadata."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frictionlens.functions.lexicon import Lexicon
from frictionlens.inputs import Inputs
from frictionlens.operators import extract
from frictionlens.sources import calls, exports, mail
from frictionlens.sources.records import metadata_lookup


class Context(Inputs):
    """Inputs of one folder plus the derived frames most plans start from."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon.from_tables(self.table("lexicon_terms"), self.table("category_config"))

    @property
    def categories(self) -> DataFrame:
        return self.table("category_config")

    def canonical_mail(self) -> DataFrame:
        return mail.canonical_mail(self.table("inbox_mail"), self.table("inbox_consent"))

    def canonical_calls(self) -> DataFrame:
        return calls.canonical_calls(self.table("call_transcripts"))

    def candidates(self) -> DataFrame:
        """Stored candidate history: each record's first scorer reply, flattened."""
        return extract.stored_candidates(self.table("scorer_replies"))

    @property
    def metadata(self):
        return metadata_lookup(self.table("inbox_mail"), self.table("inbox_consent"),
                               self.table("call_transcripts"))

    @cached_property
    def default_run_micros(self) -> int:
        """The newest scorer reply time in microseconds: a deterministic 'now' for runs over this folder."""
        row = self.table("scorer_replies").agg(F.max(F.unix_micros("scored_at")).alias("m")).first()
        return int(row["m"] or 0)


class DeliveredContext(Context):
    """Inputs whose mail and calls are the JSON deliveries of ``source_exports``."""

    def table(self, name: str) -> DataFrame:
        if name in exports.DELIVERED:
            return exports.delivered_rows(super().table("source_exports"), name)
        return super().table(name)
