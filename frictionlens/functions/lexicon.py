r"""Keyword lexicon as native column expressions.

The lexicon (``lexicon_terms``) is configuration: a few dozen to a few thousand
phrases.  It is read once; each category's phrases become one array literal, so
an expression stays small however many phrases there are.  Matching runs
map-side in the JVM - no join of text against terms, no shuffle of message bodies.

Matching rules
--------------
* ``keyword`` terms hit when the phrase occurs at the start of the lower-cased
  text or right after a character that is not a Unicode letter, digit or
  underscore (a leading word boundary only: a stem also hits longer words).
  The single term ``$`` hits anywhere.
* ``acute`` terms (attrition cues) hit anywhere as plain substrings.
* A category's hits are the number of its distinct phrases that hit.

A phrase is first searched as a plain substring.  Only where it occurs does the
pattern ``\Qphrase\E(?<![letter digit _]\Qphrase\E)`` look for an occurrence
without a word character right before it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


ANYWHERE = "$"


WORD_CHAR = r"[\p{L}\p{N}_]"


def keyword_regex(phrase: Column) -> Column:
    """Java pattern finding ``phrase`` (lower case) where no word character comes right before it."""
    literal = F.concat(F.lit(r"\Q"), F.replace(phrase, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.concat(literal, F.lit(f"(?<!{WORD_CHAR}"), literal, F.lit(")"))


def keyword_hit(low: Column, phrase: Column | str) -> Column:
    """True when ``phrase`` hits the lower-cased text ``low`` under the keyword rule."""
    phrase = F.lit(phrase)
    return low.contains(phrase) & ((phrase == ANYWHERE) | F.rlike(low, keyword_regex(phrase)))


@dataclass
class Lexicon:
    """Keyword phrases per category, attrition cues, and the category tie order."""

    keywords: dict[str, list[str]]
    acute: list[str]
    rank: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_tables(cls, terms: DataFrame, categories: DataFrame) -> "Lexicon":
        rows = (terms.select("category", "pattern", "kind")
                .filter(F.col("pattern").isNotNull()).collect())
        keywords: dict[str, list[str]] = {}
        acute: list[str] = []
        for row in rows:
            phrase = row["pattern"].lower()
            if row["kind"] == "keyword" and row["category"] is not None:
                bucket = keywords.setdefault(row["category"], [])
                if phrase not in bucket:
                    bucket.append(phrase)
            elif row["kind"] == "acute" and phrase not in acute:
                acute.append(phrase)
        ords = {r["category"]: r["ord"] for r in
                categories.select("category", "ord").filter(F.col("category").isin(*keywords)).collect()}
        # Tie order: smaller ord first; categories without ord after, by name.
        ordered = sorted(keywords, key=lambda c: (ords.get(c) is None, ords.get(c) or 0, c))
        for phrases in keywords.values():
            phrases.sort()
        return cls(keywords=keywords, acute=sorted(acute), rank={c: i for i, c in enumerate(ordered)})

    @property
    def categories(self) -> list[str]:
        return sorted(self.keywords, key=lambda c: self.rank[c])

    def hits(self, low: Column, category: str) -> Column:
        """Distinct phrases of ``category`` that hit ``low`` (int)."""
        return F.size(F.filter(F.lit(self.keywords[category]), lambda phrase: keyword_hit(low, phrase)))

    def is_acute(self, low: Column) -> Column:
        return F.exists(F.lit(self.acute), low.contains) if self.acute else F.lit(False)

    def hit_array(self, low: Column) -> Column:
        """array<struct<hits int, neg_rank int, category string>> over all rule categories."""
        return F.array(*[
            F.struct(self.hits(low, c).alias("hits"), F.lit(-self.rank[c]).alias("neg_rank"),
                     F.lit(c).alias("category"))
            for c in self.categories
        ])

    def quote_source(self, sentences: Column, winner: Column, content: Column, fallback_chars: int) -> Column:
        """First sentence hit by a winner phrase, else the first ``fallback_chars`` of ``content``."""
        pick = F.lit(None).cast("string")
        for c in self.categories:
            first = F.get(F.filter(sentences, self._sentence_test(c)), 0)
            pick = F.when(winner == c, first).otherwise(pick)
        return F.coalesce(pick, F.substring(content, 1, fallback_chars))

    def _sentence_test(self, category: str):
        def test(sentence: Column) -> Column:
            return F.exists(F.lit(self.keywords[category]), lambda phrase: keyword_hit(F.lower(sentence), phrase))
        return test
