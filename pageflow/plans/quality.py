"""Data-quality reports over the captured feeds: producer resends, key
placement, partition skew, postcode variants, hot keys, distinct visitors
and arrival delays.

Every report pre-aggregates before it shuffles, and lists are only built
over values already reduced to their distinct members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageflow.config import PipelineSettings
from pageflow.functions.validation import postcode_form
from pageflow.functions.windows import seconds_between, truncate_seconds
from pageflow.operators.dedup import distinct_messages
from pageflow.plans import replay
from pageflow.sources.tables import app_messages, web_events

DEFAULT = PipelineSettings()
PAYLOAD = ["user_id", "postcode", "webpage", "timestamp"]


def _valid(spark: SparkSession, base: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    return replay.routed_of(web_events(spark, base), settings, valid_only=True)


def producer_duplicate_detection(spark: SparkSession, base: str, within_s: float = 1.0) -> DataFrame:
    """Payloads resent by the producer under a new offset within ``within_s``.

    Offsets rise with arrival inside a partition, so a message repeats an
    earlier one within the limit exactly when the previous message with the
    same payload (by offset) arrived within it. Chains are numbered by their
    first message; nulls in the payload compare equal. A payload holds its visitor
    and second, so few messages share one.
    """
    msgs = distinct_messages(web_events(spark, base))
    by_offset = Window.partitionBy("topic", "partition", *PAYLOAD).orderBy("offset")
    since = seconds_between(F.col("received_at"), F.lag("received_at").over(by_offset))
    flagged = msgs.withColumn("dup", F.coalesce(since <= F.lit(within_s), F.lit(False)))
    chained = flagged.withColumn("original_offset", F.max(F.when(~F.col("dup"), F.col("offset"))).over(by_offset))
    return chained.where("dup").select("topic", "partition", "offset", "original_offset")


def partition_key_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Postcodes whose messages land in more than one partition of a topic."""
    msgs = distinct_messages(web_events(spark, base).select("topic", "partition", "offset", "postcode")).where(F.col("postcode").isNotNull())
    per_part = msgs.groupBy("topic", "postcode", "partition").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_part.groupBy("topic", "postcode").agg(
        F.sort_array(F.collect_list("partition")).alias("partitions"), F.sum("n").cast("long").alias("rows")
    )
    return per_key.where(F.size("partitions") >= 2)


def partition_skew_report(spark: SparkSession, base: str) -> DataFrame:
    """Each partition's message count against its topic's mean."""
    key = ["topic", "partition", "offset"]
    web = distinct_messages(web_events(spark, base).select(*key))
    app = distinct_messages(app_messages(spark, base).select(*key))
    counts = web.unionByName(app).groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("rows"))
    topic = Window.partitionBy("topic")
    return counts.withColumn("ratio", F.col("rows") / F.avg("rows").over(topic))


def postcode_variant_report(spark: SparkSession, base: str) -> DataFrame:
    """Valid postcodes that differ only by case or white space."""
    per_raw = _valid(spark, base).groupBy("postcode").agg(F.count(F.lit(1)).alias("n"))
    per_form = per_raw.groupBy(postcode_form(F.col("postcode")).alias("form")).agg(
        F.sort_array(F.collect_list("postcode")).alias("variants"), F.sum("n").cast("long").alias("rows")
    )
    return per_form.where(F.size("variants") >= 2)


def hot_key_share(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Top ``k`` postcodes per hour of arrival by share of valid traffic."""
    per_key = _valid(spark, base).groupBy(truncate_seconds(F.col("received_at"), 3600).alias("hour"), "postcode").agg(
        F.count(F.lit(1)).alias("rows")
    )
    totals = per_key.groupBy("hour").agg(F.sum("rows").alias("total"))
    # A row number filtered to the top k lets Spark keep only k rows per hour
    # in each task before the shuffle. Ordering on the raw bytes of the key
    # matches code-point order.
    by_hour = Window.partitionBy("hour").orderBy(F.col("rows").desc(), F.col("postcode").cast("binary"))
    top = per_key.withColumn("rank", F.row_number().over(by_hour)).where(F.col("rank") <= k)
    return top.join(totals, "hour").select(
        "hour", F.col("rank").cast("int").alias("rank"), "postcode", "rows", (F.col("rows") / F.col("total")).alias("share")
    )


def approx_distinct_visitors(spark: SparkSession, base: str, lg_k: int = 16) -> DataFrame:
    """Distinct visitors per postcode and hour of event time from mergeable
    HLL sketches: exact while a group is small (the sketch keeps a list of
    hashes), and within a fraction of a percent for large groups."""
    valid = _valid(spark, base).where(F.col("user_id").isNotNull())
    hour = F.timestamp_seconds(F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(3600)))
    agg = valid.groupBy("postcode", hour.alias("hour")).agg(
        F.hll_sketch_agg("user_id", lg_k).alias("sketch"), F.count(F.lit(1)).alias("rows")
    )
    return agg.select("postcode", "hour", F.hll_sketch_estimate("sketch").alias("visitors"), "rows")


def arrival_delay_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate delay quantiles per partition and hour of arrival.

    ``percentile_approx`` keeps a bounded summary per group, merged across
    tasks, with rank error at most ``1 / accuracy`` of the group size.
    """
    valid = _valid(spark, base)
    delay = seconds_between(F.col("received_at"), F.timestamp_seconds("timestamp"))
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99, 0.999], accuracy)
    agg = valid.groupBy("topic", "partition", truncate_seconds(F.col("received_at"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q")
    )
    return agg.select(
        "topic",
        "partition",
        "hour",
        "rows",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
        F.col("q")[3].alias("p999"),
    )
