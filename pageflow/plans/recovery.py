"""Second chances for quarantined messages: once their schemas are known, or as JSON text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.config import MESSAGE_KEY
from pageflow.functions.render import EVENT_FIELDS
from pageflow.plans.legacy import parse_lines
from pageflow.session import scratch_path
from pageflow.sources.avro import PAGEVIEW_SUBJECT, decode_records
from pageflow.sources.tables import SCHEMAS, WEB_EVENTS, app_messages, table_location, writer_schemas
from pageflow.streaming.state import exists

KEY = list(MESSAGE_KEY)
QUARANTINE_SCHEMA = "topic string, partition int, offset bigint, broker_time timestamp, value binary"


def tried_again(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """The events that ``messages`` hold, with ``recovered_as``: ``avro``, ``json`` or null.

    Text counts as JSON if it is valid UTF-8 and one JSON object. A message that is neither
    has null in all event columns, and so have null and empty messages.
    """
    decoded = decode_records(messages, registry)
    text = F.when(F.col("error").isNotNull(), F.try_validate_utf8(F.col("value").cast("string")))
    # The JSON parser names its columns like the decoder does.
    parsed = parse_lines(decoded.select(*KEY, "broker_time", "error", F.struct(*EVENT_FIELDS).alias("avro"), text.alias("value")))
    found = parsed.withColumn("recovered_as", F.when(F.col("error").isNull(), "avro").when(F.col("parse_ok"), "json"))
    events = {name: F.when(F.col("recovered_as") == "avro", F.col(f"avro.{name}")).otherwise(F.col(name)) for name in EVENT_FIELDS}
    return found.select(*KEY, "broker_time", "recovered_as", *(value.alias(name) for name, value in events.items()))


def recovered_events(spark: SparkSession, root: str) -> DataFrame:
    """What was recovered so far, with the columns of captured events and ``recovered_as``."""
    schema, path = f"{SCHEMAS[WEB_EVENTS]}, recovered_as string", table_location(root, WEB_EVENTS)
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def still_quarantined(spark: SparkSession, quarantine: str, root: str) -> DataFrame:
    """The quarantined messages that nothing was recovered from, with their bytes."""
    messages = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine)
    return messages.join(recovered_events(spark, root).select(*KEY), KEY, "left_anti")


def recover(spark: SparkSession, quarantine: str, root: str, registry: DataFrame) -> None:
    """Decodes what is still in quarantine again and appends the events under ``root``.

    They form a table of captured events there, which the replay's counts read like any
    other feed. The table is also the record of what was recovered: events appear in it in one
    commit, so a run that fails leaves nothing behind and a later one repeats nothing.
    """
    # A re-delivered message may have been quarantined more than once.
    waiting = still_quarantined(spark, quarantine, root).dropDuplicates(KEY)
    events = tried_again(waiting, registry).where("recovered_as is not null").withColumnRenamed("broker_time", "received_at")
    events.select(*KEY, "received_at", *EVENT_FIELDS, "recovered_as").write.mode("append").parquet(table_location(root, WEB_EVENTS))


def quarantine_recovery(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Recovers app messages that a job quarantined when it knew only the first writer schema.

    One row per quarantined message, with its event if there is one. Where ``out`` already
    holds the quarantine, it is taken as it is.
    """
    out = out or scratch_path(spark, "recovery")
    quarantine, registry = f"{out}/quarantine", writer_schemas(spark, base)
    if not exists(spark, f"{quarantine}/_SUCCESS"):
        first = registry.where((F.col("subject") == PAGEVIEW_SUBJECT) & (F.col("version") == 1))
        skipped = decode_records(app_messages(spark, base), first).where(F.col("error").isNotNull())
        skipped.select(*KEY, "broker_time", "value").write.mode("append").parquet(quarantine)
    recover(spark, quarantine, out, registry)
    messages = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine).select(*KEY).distinct()
    return messages.join(recovered_events(spark, out), KEY, "left").select(*KEY, "recovered_as", *EVENT_FIELDS)
