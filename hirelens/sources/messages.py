"""The posting topic: canonical postings as keyed JSON messages, and decoding them back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens import schemas
from hirelens.functions import text, times


def batch_stamp(now: dt.datetime | None = None) -> Column:
    """One UTC stamp for a whole batch: ``now`` if given, else the query's start time.

    Spark fixes ``current_timestamp()`` once per query, so every message of
    a batch gets the same stamp.
    """
    if now is not None:
        return F.lit(now.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    return times.epoch_millis_to_utc(F.unix_millis(F.current_timestamp()))


def to_messages(postings: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """(key, value) per posting: key source:source_posting_id, value the posting as JSON.

    Times are ISO-8601 UTC text; raw_payload is nested as an object.
    """
    stamp = batch_stamp(now)
    value = F.to_json(F.struct(
        "source", "source_posting_id", "company", "title", "location", "url", "description", "remote",
        "salary_min", "salary_max", "salary_currency",
        times.to_iso_utc(F.col("posted_at")).alias("posted_at"),
        times.to_iso_utc(F.coalesce(F.col("ingested_at"), stamp)).alias("ingested_at"),
        F.try_parse_json(F.col("raw_payload")).alias("raw_payload")))
    return postings.select(text.listing_id("source", "source_posting_id").alias("key"), value.alias("value"))


def _field(value: Column, name: str, kind: str) -> Column:
    """A canonical field of the parsed message if it has the declared JSON type, else NULL."""
    field = F.try_variant_get(value, f"$[0].{name}", "variant")
    found = F.schema_of_variant(field)
    fits = {"string": found == "STRING", "boolean": found == "BOOLEAN", "double": found.isin("BIGINT", "DOUBLE") | found.startswith("DECIMAL")}[kind]
    return F.when(fits, F.try_variant_get(field, "$", kind))


def read_messages(messages: DataFrame) -> DataFrame:
    """Every message with its canonical fields, or with the ``reason`` why it has none.

    A value that is one JSON object is readable; NULL, cut or non-JSON values are
    not, nor is an object with other text around it. Fields are read by name, and a
    missing or mistyped one is NULL. ingested_at is converted to UTC, posted_at
    stays text and raw_payload keeps the nested payload as JSON text.

    Values are parsed once, as the first element of a list whose second one proves
    that nothing else came between.
    """
    parsed = messages.withColumn("parsed", F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit(',"end"]'))))
    whole = F.coalesce(F.try_variant_get("parsed", "$[1]", "string") == "end", F.lit(False)) & F.col("value").rlike(r"^\s*\{")
    fields = [_field(F.col("parsed"), f.name, f.dataType.simpleString()).alias(f.name) for f in T.StructType.fromDDL(schemas.MESSAGE_VALUE_DDL) if f.name != "raw_payload"]
    payload = F.from_json("value", "raw_payload string")["raw_payload"]
    return parsed.select(
        *messages.columns, F.when(F.col("value").isNull(), F.lit("null value")).when(~whole, F.lit("not a JSON object")).alias("reason"),
        *fields, payload.alias("raw_payload")).withColumn("ingested_at", times.iso_to_utc("ingested_at"))


def landed_rows(read: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The readable messages of :func:`read_messages`; ``keep`` names message columns carried along."""
    return read.filter(F.col("reason").isNull()).select("partition", "offset", *schemas.CANONICAL_COLUMNS, *(keep or []))


def rejected_messages(read: DataFrame) -> DataFrame:
    """Where the unreadable messages of :func:`read_messages` lie in the topic, and why they are unreadable."""
    return read.filter(F.col("reason").isNotNull()).select("partition", "offset", "key", "timestamp", "reason")


def publish_to_kafka(message_frame: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write (key, value) messages to a Kafka topic; needs the Kafka connector on the classpath."""
    (message_frame.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
