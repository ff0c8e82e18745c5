"""Formats conversations of typed content parts as training text, with DataFrame functions alone.

A turn's content is an array of parts: text, or an attachment (image, audio, document)
with a reference and a size. Formatting visits the parts in order: text is escaped, an
attachment becomes a placeholder and an entry in `attachments` with the number of
tokens that the placeholder expands to. Turns stay rows of their own, so a conversation
of any length is formatted in parallel; their `formatted` texts by `position` are the
conversation. Only assistant text is trained on, which `loss` marks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
#: Tokens that one unit of an attachment expands to: an image tile, a second of sound, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}
#: What stands for control in common templates, after its opening bracket. Texts get a backslash there.
_CONTROL = r"/?s>|/?INST\]|\|(?:turn|body|end|image|audio|document|im_start|im_end|endoftext)\|>"

PART = "struct<kind:string,text:string,ref:string,units:double>"


def escaped(text: Column) -> Column:
    """Text without control strings: each gets a backslash after its opening bracket, as do those that have some already."""
    return F.regexp_replace(text, rf"([<\[])(?=\\*(?:{_CONTROL}))", r"$1\\")


def unescaped(text: Column) -> Column:
    """What `escaped` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*(?:{_CONTROL}))", "$1")


def text_part(text: Column) -> Column:
    """The content of a turn that is text alone; null counts as empty."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("units")))


def format_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts", tokens_per_unit: Mapping[str, int] = TOKENS_PER_UNIT) -> DataFrame:
    """One row per turn: conversation, position (turn), formatted, loss (start and length in `formatted`, or null), attachments.

    Null roles and texts count as empty, a null or empty content as no text; parts that are null are left
    out, and parts of an unknown kind are taken as text. Repeated turns stay, and other columns are left out.
    An attachment without units expands to no tokens.
    """
    known = F.create_map(*(F.lit(x) for pair in tokens_per_unit.items() for x in pair))
    given = F.filter(F.coalesce(F.col(parts), F.array().cast(f"array<{PART}>")), lambda p: p.isNotNull())
    is_attached = lambda p: F.coalesce(p["kind"].isin(*tokens_per_unit), F.lit(False))
    placed = lambda p: F.when(is_attached(p), F.concat(F.lit("<|"), p["kind"], F.lit("|>"))).otherwise(escaped(F.coalesce(p["text"], F.lit(""))))
    attachments = F.transform(F.filter(given, is_attached), lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), F.ceil(F.coalesce(p["units"], F.lit(0.0)) * known[p["kind"]]).alias("tokens")))
    head = F.concat(F.lit(TURN), F.url_encode(F.coalesce(F.col(role), F.lit(""))), F.lit(BODY))
    made = turns.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("position"), F.col(role).alias("role"), head.alias("head"), F.array_join(F.transform(given, placed), "").alias("body"), attachments.alias("attachments"))
    loss = F.when(F.col("role") == "assistant", F.struct((F.length("head") + 1).alias("start"), F.length("body").alias("length")))
    return made.select("conv_id", "position", F.concat("head", "body", F.lit(END)).alias("formatted"), loss.alias("loss"), "attachments")


def read_turns(formatted: DataFrame) -> DataFrame:
    """Adds role, text (placeholders stay) and loss_text, all read from `formatted` and `loss`."""
    text = F.col("formatted")
    body = F.locate(BODY, text)
    return formatted.select(
        "*",
        F.url_decode(F.substring(text, F.lit(len(TURN) + 1), body - 1 - len(TURN))).alias("role"),
        unescaped(F.substring(text, body + len(BODY), F.length(text) - body - len(BODY) - len(END) + 1)).alias("text"),
        F.when(F.col("loss").isNotNull(), unescaped(F.substring(text, F.col("loss.start"), F.col("loss.length")))).alias("loss_text"),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation as read back from its formatted turns: what was said, and what is trained on.

    Turns with equal position are taken by role and text. A digest covers one whole conversation, whose text has to fit into a row.
    """
    read = read_turns(formatted).select("conv_id", F.struct("position", "role", "text", "loss_text").alias("turn"), F.length("formatted").alias("chars"))
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"), F.sum("chars").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform("turns", lambda t: F.coalesce(t["loss_text"], F.lit(""))), "")
    digest = whole.select("conv_id", F.size("turns").cast("long").alias("n_turns"), said.alias("said"), trained.alias("trained"), "formatted_chars")
    return digest.select("conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"), F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Formats turns (conv_id, turn, role, text) and returns the digests that are read back from the result."""
    return conversation_digests(format_turns(turns.withColumn("parts", text_part(F.col("text")))))
