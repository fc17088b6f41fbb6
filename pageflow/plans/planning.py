"""Capacity planning and dead-letter repair.

``traffic_forecast_per_postcode`` predicts each postcode's next-hour page
views from its past hourly counts, so partitions and state can be sized
before load arrives. ``replay_dead_letters`` repairs dead-lettered events
whose fault is mechanical, revalidates them and republishes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.config import PipelineSettings, REASON_TOO_LATE
from pageflow.functions.validation import reject_reason
from pageflow.functions.windows import truncate_seconds
from pageflow.plans import messages, replay
from pageflow.session import scratch_path
from pageflow.sources.topic import publish_records

DEFAULT = PipelineSettings()


def hourly_counts(spark: SparkSession, base: str) -> DataFrame:
    counts = replay.window_counts(replay.classified_valid(spark, base))
    return counts.groupBy("postcode", truncate_seconds(F.col("window_start"), 3600).alias("hour")).agg(F.sum("count").alias("n"))


def forecast_hours(hourly: DataFrame, weight_recent: float = 0.5) -> DataFrame:
    """Forecast for every postcode-hour that follows an hour with data.

    The forecast of hour ``h`` blends the count of ``h - 1`` with the count
    of ``h - 24`` (the same hour a day earlier) when that day is covered,
    using only data before ``h``; ``actual`` is the count seen at ``h``
    (0 if none, null after the last hour of data). Every lookup is an
    equi-join on a shifted hour, so no key ever meets all hours.
    """
    last_us = hourly.agg(F.unix_micros(F.max("hour")).alias("last")).first()["last"]
    last = F.timestamp_micros(F.lit(last_us)) if last_us is not None else F.lit(None).cast("timestamp")
    prev1 = hourly.select("postcode", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), F.col("n").alias("n1"))
    prev24 = hourly.select("postcode", (F.col("hour") + F.expr("INTERVAL 24 HOURS")).alias("hour"), F.col("n").alias("n24"))
    first = hourly.groupBy("postcode").agg(F.min("hour").alias("first"))
    joined = (
        prev1.join(prev24, ["postcode", "hour"], "left")
        .join(hourly.select("postcode", "hour", F.col("n").alias("actual")), ["postcode", "hour"], "left")
        .join(first, "postcode")
    )
    covered = F.col("hour") - F.expr("INTERVAL 24 HOURS") >= F.col("first")
    day_ago = F.coalesce(F.col("n24"), F.lit(0))
    forecast = F.when(covered, F.lit(weight_recent) * F.col("n1") + F.lit(1 - weight_recent) * day_ago).otherwise(F.col("n1").cast("double"))
    actual = F.when(F.col("hour") > last, F.lit(None).cast("long")).otherwise(F.coalesce("actual", F.lit(0)).cast("long"))
    return joined.select("postcode", "hour", forecast.alias("forecast"), actual.alias("actual"))


def traffic_forecast_per_postcode(spark: SparkSession, base: str) -> DataFrame:
    """Next-hour page-view forecasts per postcode, with the actual count where known."""
    return forecast_hours(hourly_counts(spark, base))


def repaired(dead: DataFrame, settings: PipelineSettings) -> DataFrame:
    """Applies the mechanical repairs and revalidates.

    Repairs: event times written in milliseconds are scaled to seconds, and
    postcodes are stripped of surrounding white space. Too-late rows are not
    repaired: they were valid and arriving again would not make them on time.
    """
    millis = (F.col("timestamp") >= F.lit(10**12)) & (F.col("timestamp") < F.lit(10**15))
    fixed = dead.where(F.col("reason") != REASON_TOO_LATE).select(
        "topic",
        "partition",
        "offset",
        F.col("reason").alias("original_reason"),
        "user_id",
        F.regexp_replace("postcode", r"^\p{javaWhitespace}+|\p{javaWhitespace}+$", "").alias("postcode"),
        "webpage",
        F.when(millis, F.floor(F.col("timestamp") / 1000)).otherwise(F.col("timestamp")).cast("long").alias("timestamp"),
    )
    return fixed.withColumn("reason", reject_reason(settings))


def replay_dead_letters(spark: SparkSession, base: str, target: str | None = None, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Repairs dead letters, republishes those now valid to the input topic,
    and returns the republished records with their original reason."""
    fixed = repaired(replay.dead_letters(spark, base, settings), settings)
    ok = fixed.where(F.col("reason").isNull() & F.col("user_id").isNotNull() & F.col("webpage").isNotNull())
    records = messages.keyed_records(ok).join(
        ok.select(F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "original_reason"),
        ["source_topic", "source_partition", "source_offset"],
    )
    publish_records(records.select("key", "value"), target or scratch_path(spark, "republished"))
    return records
