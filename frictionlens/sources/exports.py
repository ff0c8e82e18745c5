"""Readers for the JSON exports the mail and meeting sources hand over.

Each delivery is one file holding a JSON array of objects. The readers give
the columns of the ``inbox_mail`` and ``call_transcripts`` tables, so every gate,
canonical record and job downstream runs unchanged on exported files:

* mail objects carry ``message_id, to, from_role, received_at, subject, body``;
  ``to`` becomes ``to_address``;
* call objects carry ``id, meeting_type, targeted, title, recorded_at,
  speaker_role, share_url, transcript_excerpt``.

``ingested_at`` is the time the file arrived: the file's modification time,
read from the scan's hidden ``_metadata`` column, so a re-delivered file later
in the folder counts as a later arrival. Times are ISO-8601 text with a zone
suffix and are parsed to UTC timestamps; a time that does not parse is null.

An explicit schema keeps Spark from inferring one, which would mean a full
extra pass over every file. ``multiLine`` JSON is not splittable, so a file is
read by one task. Folders with many files spread over the cluster; one very
large export should be split by whoever writes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frictionlens.functions.replies import list_items
from frictionlens.sources import calls, mail

MAIL_JSON_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()), T.StructField("to", T.StringType()),
    T.StructField("from_role", T.StringType()), T.StructField("received_at", T.StringType()),
    T.StructField("subject", T.StringType()), T.StructField("body", T.StringType()),
])

CALL_JSON_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("meeting_type", T.StringType()),
    T.StructField("targeted", T.BooleanType()), T.StructField("title", T.StringType()),
    T.StructField("recorded_at", T.StringType()), T.StructField("speaker_role", T.StringType()),
    T.StructField("share_url", T.StringType()), T.StructField("transcript_excerpt", T.StringType()),
])


def _time(col: str):
    return F.when(F.col(col).rlike(r"^\d{4}-\d{2}-\d{2}T"), F.try_to_timestamp(F.col(col)))


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("multiLine", True).option("mode", "PERMISSIVE")
            .json(path).select("*", F.col("_metadata.file_modification_time").alias("ingested_at")))


def read_mail_export(spark: SparkSession, path: str) -> DataFrame:
    """Mail export files under ``path`` as ``inbox_mail`` rows."""
    return _mail_rows(_read(spark, path, MAIL_JSON_SCHEMA))


def _mail_rows(raw: DataFrame) -> DataFrame:
    return raw.select("message_id", F.col("to").alias("to_address"), "from_role",
                      _time("received_at").alias("received_at"), "subject", "body", "ingested_at")


def read_call_export(spark: SparkSession, path: str) -> DataFrame:
    """Meeting export files under ``path`` as ``call_transcripts`` rows."""
    return _call_rows(_read(spark, path, CALL_JSON_SCHEMA))


def _call_rows(raw: DataFrame) -> DataFrame:
    return raw.select("id", "meeting_type", "targeted", "title", _time("recorded_at").alias("recorded_at"),
                      "speaker_role", "share_url", "transcript_excerpt", "ingested_at")


# Per source: the fields of a delivered item, the field that names it, and its rows.
DELIVERED = {
    mail.SOURCE_NAME: (MAIL_JSON_SCHEMA, "message_id", _mail_rows),
    calls.SOURCE_NAME: (CALL_JSON_SCHEMA, "id", _call_rows),
}


def _parsed(deliveries: DataFrame, source: str) -> DataFrame:
    items = list_items(F.col("payload"), DELIVERED[source][0])
    return deliveries.filter(F.col("source_name") == source).select("export_id", "delivered_at", items.alias("items"))


def delivered_rows(deliveries: DataFrame, source: str) -> DataFrame:
    """Items of a table of JSON deliveries in the columns of the source's own table.

    ``deliveries`` has export_id, source_name, delivered_at and payload (a JSON array). What can't be
    read is left out and spoils nothing else; ``unreadable`` lists it.
    """
    _, key, rows = DELIVERED[source]
    items = _parsed(deliveries, source).select(F.col("delivered_at").alias("ingested_at"), F.explode("items").alias("item"))
    return rows(items.select("ingested_at", "item.*").filter(F.col(key).isNotNull()))


def unreadable(deliveries: DataFrame, source: str) -> DataFrame:
    """export_id and pos of each item that is no object with a key; pos is null where the whole payload can't be read."""
    items = _parsed(deliveries, source).select("export_id", F.col("items").isNull().alias("_all"),
                                               F.posexplode_outer("items").alias("pos", "item"))
    bad = F.col("_all") | (F.col("pos").isNotNull() & F.col(f"item.{DELIVERED[source][1]}").isNull())
    return items.filter(bad).select("export_id", "pos")
