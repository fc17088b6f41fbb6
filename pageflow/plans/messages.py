"""Queries over the app topic's raw records: scanning, decoding, quarantine,
schema versions, key checks, traffic, offsets and publishing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pageflow.config import PipelineSettings
from pageflow.functions.windows import truncate_seconds
from pageflow.operators.scan import prefix_scan
from pageflow.plans import feed, replay
from pageflow.session import saved, scratch_path
from pageflow.sources.avro import PAGEVIEW_SUBJECT, READER_COLUMNS, decode_records, framed_record, load_registry
from pageflow.sources.tables import APP_MESSAGES, app_messages, offset_samples, table_location, web_events, writer_schemas
from pageflow.sources.topic import publish_records, topic_stream

log = logging.getLogger(__name__)

DEFAULT = PipelineSettings()
KEY = ["topic", "partition", "offset"]
# Partition-level tables joined onto messages stay below this many rows.
MAX_PARTITION_ROWS = 100_000


def topic_scan(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One typed row per record, read from the topic as a stream.

    The rows are written to ``out``, with the checkpoint beside them: a first run
    starts at the earliest record, and a later one adds what is new.
    """
    out = out or scratch_path(spark, "topic-scan")
    rows = scanned(topic_stream(spark, table_location(base, APP_MESSAGES)))
    writer = rows.writeStream.format("parquet").option("checkpointLocation", f"{out}/checkpoint")
    writer.trigger(availableNow=True).start(f"{out}/rows").awaitTermination()
    return spark.read.schema(rows.schema).parquet(f"{out}/rows")


def scanned(records: DataFrame) -> DataFrame:
    """What later steps need to know of each record beside its value."""
    return records.select(
        *KEY,
        F.col("timestamp").alias("broker_time"),
        F.col("key").cast("string").alias("key_text"),
        F.octet_length("value").cast("int").alias("value_bytes"),
    )


def _decoded(spark: SparkSession, base: str) -> DataFrame:
    return decode_records(app_messages(spark, base), writer_schemas(spark, base))


def decode_avro_messages(spark: SparkSession, base: str) -> DataFrame:
    d = _decoded(spark, base).where(F.col("error").isNull())
    return d.select(*KEY, "schema_id", *READER_COLUMNS)


def read_mixed_schema_versions(spark: SparkSession, base: str) -> DataFrame:
    d = _decoded(spark, base).where(F.col("error").isNull())
    return d.select(*KEY, *READER_COLUMNS, "referrer", "device")


def skip_corrupt_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every record that does not decode, with its bytes and the reason.

    They are written to a quarantine folder and read from there. Their number is
    observed as the rows flow, and logged.
    """
    skipped, out = Observation("quarantine"), scratch_path(spark, "quarantine")
    bad = _decoded(spark, base).where(F.col("error").isNotNull()).select(*KEY, "broker_time", "value", F.col("error").alias("reason"))
    bad.observe(skipped, F.count(F.lit(1)).alias("skipped")).write.parquet(out)
    log.info("%d messages quarantined in %s", skipped.get["skipped"], out)
    return spark.read.schema(bad.schema).parquet(out).drop("broker_time")


def schema_version_mix(spark: SparkSession, base: str) -> DataFrame:
    """Records per writer schema id and hour, with registration and decode counts."""
    schemas = load_registry(writer_schemas(spark, base))
    registered = [(sid,) for sid, w in schemas.items() if w.subject == PAGEVIEW_SUBJECT]
    registry = spark.createDataFrame(registered, "schema_id int").withColumn("registered", F.lit(True))
    d = decode_records(app_messages(spark, base), schemas)
    agg = d.groupBy(truncate_seconds(F.col("broker_time"), 3600).alias("hour"), "schema_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("error").isNull()).alias("decoded")
    )
    joined = agg.join(F.broadcast(registry), "schema_id", "left")
    return joined.select("hour", "schema_id", "messages", F.coalesce("registered", F.lit(False)).alias("registered"), "decoded")


def key_postcode_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Decoded records whose key is missing or is not their postcode's bytes."""
    d = _decoded(spark, base).where(F.col("error").isNull())
    bad = F.col("key").isNull() | (F.col("key") != F.encode(F.col("postcode"), "UTF-8"))
    return d.where(bad).select(*KEY, F.col("key").cast("string").alias("key_text"), "postcode")


def topic_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Per partition and minute: message and byte rates and the end offset."""
    m = app_messages(spark, base)
    per_minute = m.groupBy("topic", "partition", truncate_seconds(F.col("timestamp"), 60).alias("minute")).agg(
        (F.count(F.lit(1)) / F.lit(60.0)).alias("messages_per_s"),
        (F.sum(F.coalesce(F.octet_length("value"), F.lit(0))) / F.lit(60.0)).alias("bytes_per_s"),
        F.max("offset").alias("max_offset"),
    )
    run = prefix_scan(per_minute, ["minute"], {"end": ("max", "max_offset")}, group_cols=["topic", "partition"], inclusive=True)
    return run.select("topic", "partition", "minute", "messages_per_s", "bytes_per_s", (F.col("end") + 1).cast("long").alias("end_offset"))


def resume_from_offsets(spark: SparkSession, base: str, group: str = "pv-window-counter") -> DataFrame:
    """Records the group still has to read: from its largest committed offset
    per partition, or from the earliest where it never committed."""
    starts = (
        offset_samples(spark, base)
        .where((F.col("group_id") == group) & F.col("committed_offset").isNotNull())
        .groupBy("topic", "partition")
        .agg(F.max("committed_offset").alias("start"))
    )
    n = starts.count()
    side = F.broadcast(starts) if n <= MAX_PARTITION_ROWS else starts
    m = app_messages(spark, base).select(*KEY)
    return m.join(side, ["topic", "partition"], "left").where(F.col("start").isNull() | (F.col("offset") >= F.col("start"))).select(*KEY)


def keyed_records(valid: DataFrame) -> DataFrame:
    """Framed Avro records (schema id 1) keyed by postcode."""
    fields = [("user_id", "long"), ("postcode", "string"), ("webpage", "string"), ("timestamp", "long")]
    return valid.select(
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.encode(F.col("postcode"), "UTF-8").alias("key"),
        framed_record(1, fields).alias("value"),
    )


def publish_keyed_messages(spark: SparkSession, base: str, target: str | None = None, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Encodes valid captured events and writes them to a topic table."""
    valid = replay.routed_of(web_events(spark, base), settings, valid_only=True).where(
        F.col("user_id").isNotNull() & F.col("webpage").isNotNull()
    )
    records = saved(keyed_records(valid))
    publish_records(records.select("key", "value"), target or scratch_path(spark, "published"))
    return records


def dead_letter_records(spark: SparkSession, base: str) -> DataFrame:
    """Dead-letter rows as topic records keyed by their original postcode."""
    dead = replay.dead_letters(spark, base)
    return dead.select(
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.encode(F.col("postcode"), "UTF-8").alias("key"),
        F.encode(F.col("line"), "UTF-8").alias("value"),
        "reason",
    )


def dead_letter_topic_publish(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    records = saved(dead_letter_records(spark, base))
    publish_records(records.select("key", "value", "reason"), target or scratch_path(spark, "dead-letter-topic"))
    return records


def merge_feed_counts(web: DataFrame, app: DataFrame, legacy: DataFrame) -> DataFrame:
    """Sums per-minute partial counts of the three feeds; absent feeds count 0.

    The merge is a union and a sum, so it is associative and commutative:
    partial counts can be folded in any order or grouping.
    """
    parts = [
        df.select("postcode", "window_start", "window_end", *[F.lit(0).cast("long").alias(o) for o in ("web", "app", "legacy") if o != name], F.col("count").alias(name))
        for name, df in (("web", web), ("app", app), ("legacy", legacy))
    ]
    merged = parts[0].unionByName(parts[1]).unionByName(parts[2])
    total = merged.groupBy("postcode", "window_start", "window_end").agg(
        F.sum("web").alias("web"), F.sum("app").alias("app"), F.sum("legacy").alias("legacy")
    )
    total = total.withColumn("count", F.col("web") + F.col("app") + F.col("legacy"))
    return total.where(F.col("count") > 0).select(
        "postcode", "window_start", "window_end", *[F.col(c).cast("long").alias(c) for c in ("count", "web", "app", "legacy")]
    )


def _counts(valid: DataFrame, settings: PipelineSettings) -> DataFrame:
    from pageflow.functions.windows import with_window

    return with_window(valid, settings.window_s).groupBy("postcode", "window_start", "window_end").agg(F.count(F.lit(1)).alias("count"))


def merge_partial_counts(spark: SparkSession, base: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """One total per postcode and minute over the web, app and legacy feeds."""
    from pageflow.functions.validation import route
    from pageflow.plans import legacy

    web = feed.valid_messages(spark, base, settings)
    app = route(decode_avro_messages(spark, base).dropDuplicates(KEY), settings).where(F.col("reason").isNull())
    old = route(legacy.parse_json_messages(spark, base).where("parse_ok"), settings).where(F.col("reason").isNull())
    return merge_feed_counts(_counts(web, settings), _counts(app, settings), _counts(old, settings))
