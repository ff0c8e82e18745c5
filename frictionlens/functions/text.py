"""Text clean-up expressions.

Two white-space notions are used on purpose:

* ``ASCII_SPACE`` - blank, tab, CR, LF, FF and VT: what address, subject and
  quote trimming removes.
* ``UNICODE_SPACE`` - the Unicode White_Space set, used to split sentences and to
  collapse blanks inside quotes (no-break spaces and the like count there).

Both are written as explicit character classes so the same pattern means the
same thing in Java regular expressions and in RE2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank, tab, LF, VT, FF, CR.
ASCII_SPACE_CLASS = r"[ \t\n\x{0B}\f\r]"
# Unicode White_Space: tab..CR, blank, NEL, no-break space, ogham mark, en quad..hair
# space, line and paragraph separators, narrow no-break space, medium math space,
# ideographic space.
UNICODE_SPACE_CLASS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
# The characters of UNICODE_SPACE_CLASS.
UNICODE_SPACES = ("\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                  "\u2028\u2029\u202f\u205f\u3000")
# A character that is not a Unicode letter, digit or underscore.
NON_WORD_CLASS = r"[^\p{L}\p{N}_]"

SENTENCE_SPLIT = r"(?<=[.!?])" + UNICODE_SPACE_CLASS + "+"

QUOTE_CHARS = 200
FALLBACK_CHARS = 160


def ascii_trim(col: Column) -> Column:
    """Strip blank, tab, CR, LF, FF and VT at both ends."""
    return F.regexp_replace(col, rf"^{ASCII_SPACE_CLASS}+|{ASCII_SPACE_CLASS}+$", "")


def unicode_trim(col: Column) -> Column:
    """Strip Unicode white space at both ends.

    A pattern would be tried at every character of a long text.
    """
    return F.trim(col, F.lit(UNICODE_SPACES))


def normalise_address(col: Column) -> Column:
    """Canonical inbox address: Unicode lower case, trimmed."""
    return ascii_trim(F.lower(col))


def sentences(content: Column) -> Column:
    """array<string> of sentences: trim, split after . ! ? plus white space, trim, drop empties."""
    parts = F.split(unicode_trim(content), SENTENCE_SPLIT)
    return F.filter(F.transform(parts, unicode_trim), lambda s: s != F.lit(""))


def clean_quote(col: Column) -> Column:
    """Collapse white-space runs to one blank, trim, strip '"' at both ends, cut to 200 chars."""
    collapsed = unicode_trim(F.regexp_replace(col, UNICODE_SPACE_CLASS + "+", " "))
    unquoted = F.regexp_replace(collapsed, r'^"+|"+$', "")
    return F.substring(unquoted, 1, QUOTE_CHARS)


def iso_utc(ts: Column) -> Column:
    """ISO-8601 UTC text of a timestamp, e.g. 2026-06-17T20:00:00Z (session zone is UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def clamp_grade(col: Column) -> Column:
    """Whole grade 1..5: truncate toward zero, clamp; null or non-number -> 1.

    Clamping in the double domain first keeps the cast safe under ANSI mode.
    """
    as_double = col.cast("double")
    clamped = F.greatest(F.lit(1.0), F.least(F.lit(5.0), F.coalesce(as_double, F.lit(1.0))))
    return F.when(F.isnan(as_double), F.lit(1)).otherwise(clamped.cast("int"))


def epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp")
