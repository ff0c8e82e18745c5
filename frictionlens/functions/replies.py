"""JSON texts of external services, read item by item."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def _whole(text: Column, kind: str) -> Column:
    """The text as one JSON value of type ``kind``; null for any other text.

    The text is put into a list with a field after it: text beside the value then makes
    a second element or hides the field.
    """
    wrapped = F.concat(F.lit('{"values":['), text, F.lit('],"end":1}'))
    parsed = F.from_json(wrapped, f"values array<{kind}>, end int", JSON_OPTIONS)
    return F.when((parsed["end"] == 1) & (F.size(parsed["values"]) == 1), F.get(parsed["values"], 0))


def _each(items: Column, item: T.StructType) -> Column:
    """Each item read by itself, so one that is no object becomes null and the others stay."""
    return F.transform(items, lambda x: F.from_json(x, item, JSON_OPTIONS))


def reply_items(response: Column, name: str, item: T.StructType) -> Column:
    """Items of the array ``name`` in a reply that is one JSON object; null for any other text."""
    return _each(_whole(response, f"struct<`{name}`:array<string>>")[name], item)


def list_items(text: Column, item: T.StructType) -> Column:
    """Items of a text that is one JSON array; null for any other text."""
    return _each(_whole(text, "array<string>"), item)
