"""Queries over arrival time: micro-batch watermarks, reject volume and
spikes, idle partitions, ingest rates and availability.

Batches are epoch-aligned ranges of broker time, as a trigger every ten
seconds would cut them. Running values over batches and rejects use the
distributed ordered scans, never one task over the whole history.
"""

from __future__ import annotations

from functools import reduce

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageflow.config import EVENT_ARRIVAL_ORDER, PipelineSettings
from pageflow.functions.validation import is_valid
from pageflow.functions.windows import seconds_between, truncate_seconds
from pageflow.operators.dedup import distinct_messages
from pageflow.operators.lateness import arrival_position
from pageflow.operators.scan import prefix_scan
from pageflow.plans import replay
from pageflow.sources.tables import app_messages, legacy_lines, web_events

DEFAULT = PipelineSettings()
BATCH_S = 10


def _batched(spark: SparkSession, base: str, settings: PipelineSettings, batch_s: int) -> DataFrame:
    return replay.routed_messages(spark, base, settings).withColumn("batch_start", truncate_seconds(F.col("received_at"), batch_s))


def _batched_marks(spark: SparkSession, base: str, settings: PipelineSettings, batch_s: int) -> DataFrame:
    """Arrivals with their batch and valid event time. Only maxima and the
    set of batches are taken from these, which copies cannot change, so no
    deduplication is needed."""
    ev = web_events(spark, base).select("topic", "partition", "received_at", "postcode", "timestamp")
    return ev.select(
        "topic",
        "partition",
        truncate_seconds(F.col("received_at"), batch_s).alias("batch_start"),
        F.when(is_valid(settings), F.col("timestamp")).alias("valid_t"),
    )


def dlq_routed_count(spark: SparkSession, base: str, batch_s: int = BATCH_S, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Validator rejects per arrival batch and their running total."""
    per_batch = _batched(spark, base, settings, batch_s).groupBy("batch_start").agg(
        F.count_if(F.col("reason").isNotNull()).alias("rejects")
    )
    run = prefix_scan(per_batch, ["batch_start"], {"running_total": ("sum", "rejects")}, inclusive=True)
    return run.select("batch_start", "rejects", F.col("running_total").cast("long").alias("running_total"))


def watermark_progress(spark: SparkSession, base: str, batch_s: int = BATCH_S, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Watermark after each arrival batch: the largest valid event time so
    far minus the out-of-orderness bound; it never moves back."""
    per_batch = _batched_marks(spark, base, settings, batch_s).groupBy("batch_start").agg(F.max("valid_t").alias("batch_max"))
    run = prefix_scan(per_batch, ["batch_start"], {"mark": ("max", "batch_max")}, inclusive=True)
    return run.select(
        "batch_start",
        F.timestamp_seconds("mark").alias("max_event_time"),
        F.timestamp_seconds(F.col("mark") - F.lit(settings.out_of_orderness_s)).alias("watermark"),
    )


def partition_watermarks(
    spark: SparkSession, base: str, batch_s: int = BATCH_S, settings: PipelineSettings = DEFAULT, partitions: Sequence[int] = range(6)
) -> DataFrame:
    """Per-partition high-water marks after each batch and the combined mark,
    the minimum over the topic's ``partitions`` (null while any is silent, even
    one that never delivered a row)."""
    msgs = _batched_marks(spark, base, settings, batch_s)
    per_part = msgs.groupBy("topic", "partition", "batch_start").agg(F.max("valid_t").alias("batch_max")).checkpoint(eager=True)
    batches = per_part.select("batch_start").distinct()
    topics = F.array(*[F.lit(r["topic"]) for r in per_part.select("topic").distinct().collect()]).cast("array<string>")
    # Each batch gets a row for every partition of every topic.
    grid = batches.select("batch_start", F.explode(topics).alias("topic"))
    grid = grid.select("*", F.explode(F.array(*[F.lit(p) for p in partitions])).alias("partition")).join(per_part, ["topic", "partition", "batch_start"], "left")
    run = prefix_scan(grid, ["batch_start"], {"part_max_s": ("max", "batch_max")}, group_cols=["topic", "partition"], inclusive=True)
    per_batch = Window.partitionBy("topic", "batch_start")
    complete = F.count("part_max_s").over(per_batch) == F.count(F.lit(1)).over(per_batch)
    combined = F.when(complete, F.min("part_max_s").over(per_batch))
    out = run.withColumn("combined_s", combined)
    return out.select(
        "batch_start",
        "topic",
        "partition",
        F.timestamp_seconds("part_max_s").alias("part_max"),
        F.timestamp_seconds("combined_s").alias("combined"),
        F.timestamp_seconds(F.col("combined_s") - F.lit(settings.out_of_orderness_s)).alias("watermark"),
    )


def dlq_spike_alert(spark: SparkSession, base: str, threshold: int = 10, span_s: int = 300, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Episodes in which more than ``threshold`` rejects fall within ``span_s``.

    The count for a reject at time t is ``C(t) - C(t - span)`` with ``C`` the
    cumulative reject count; both sides come from one ordered scan in which
    the look-back points ride along with the rejects.
    """
    order = list(EVENT_ARRIVAL_ORDER)
    rejects = (
        replay.routed_messages(spark, base, settings)
        .where(F.col("reason").isNotNull())
        .select(*order, F.unix_micros("received_at").alias("t"))
        .withColumn("pos", arrival_position(*order))
    )
    span_us = span_s * 1_000_000
    times = rejects.groupBy("t").agg(F.count(F.lit(1)).alias("n"))
    # Reject counts at each time (kind 0) and two probes per time (kind 1):
    # at t and at t - span. Kind 0 sorts first at equal times, so a probe at
    # x sees every reject at or before x.
    points = times.select(F.col("t").alias("at"), F.lit(0).alias("kind"), F.lit("").alias("side"), F.lit(None).cast("long").alias("probe_t"), F.col("n").alias("w"))
    hi = times.select(F.col("t").alias("at"), F.lit(1).alias("kind"), F.lit("hi").alias("side"), F.col("t").alias("probe_t"), F.lit(0).cast("long").alias("w"))
    lo = times.select((F.col("t") - F.lit(span_us)).alias("at"), F.lit(1).alias("kind"), F.lit("lo").alias("side"), F.col("t").alias("probe_t"), F.lit(0).cast("long").alias("w"))
    marks = points.unionByName(hi).unionByName(lo)
    scanned = prefix_scan(marks, ["at", "kind", "side", "probe_t"], {"c": ("sum", "w")}, inclusive=True).where(F.col("kind") == 1)
    per_t = scanned.groupBy("probe_t").agg(
        (F.max(F.when(F.col("side") == "hi", F.col("c"))) - F.max(F.when(F.col("side") == "lo", F.col("c")))).alias("in_span")
    )
    counted = rejects.join(per_t, rejects["t"] == per_t["probe_t"]).withColumn("hot", F.col("in_span") > F.lit(threshold))
    # Episode id: the number of quiet rejects up to and including this one.
    ep = prefix_scan(counted.withColumn("quiet", F.when(F.col("hot"), 0).otherwise(1)), ["pos"], {"episode": ("sum", "quiet")}, inclusive=True)
    return (
        ep.where("hot")
        .groupBy("episode")
        .agg(F.min("received_at").alias("started_at"), F.max("received_at").alias("ended_at"), F.max("in_span").cast("long").alias("peak"))
        .drop("episode")
    )


def idle_partition_detection(spark: SparkSession, base: str, idle_s: float = 300.0) -> DataFrame:
    """Spells in which a partition delivered nothing for longer than ``idle_s``.

    No such spell fits into a slice of ``idle_s`` seconds, so the first and last
    arrival of each slice are enough to find them all.
    """
    arrivals = web_events(spark, base).where(F.col("received_at").isNotNull())
    step = F.floor(F.unix_micros("received_at") / F.lit(int(idle_s * 1_000_000)))
    slices = arrivals.groupBy("topic", "partition", step.alias("step")).agg(F.min("received_at").alias("gap_end"), F.max("received_at").alias("last"))
    order = Window.partitionBy("topic", "partition").orderBy("step")
    spells = slices.withColumn("gap_start", F.lag("last").over(order)).withColumn("gap_s", seconds_between(F.col("gap_end"), F.col("gap_start")))
    return spells.where(F.col("gap_s") > F.lit(idle_s)).select("topic", "partition", "gap_start", "gap_end", "gap_s")


def _arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Distinct messages of all three feeds with their arrival time."""
    web = distinct_messages(web_events(spark, base).select("topic", "partition", "offset", "received_at"))
    app = distinct_messages(app_messages(spark, base).select("topic", "partition", "offset", F.col("timestamp").alias("received_at")))
    legacy = distinct_messages(legacy_lines(spark, base).select("topic", "partition", "offset", "received_at"))
    return reduce(DataFrame.unionByName, [web, app, legacy])


def peak_ingest_rates(spark: SparkSession, base: str) -> DataFrame:
    """Peak messages per second and per minute and the mean rate per topic.

    One aggregation chain over one read: seconds fold into minutes, minutes
    into topics, each step carrying the counts and extremes the next needs.
    """
    a = _arrivals(spark, base)
    per_s = a.groupBy("topic", truncate_seconds(F.col("received_at"), 1).alias("s")).agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    per_min = per_s.groupBy("topic", truncate_seconds(F.col("s"), 60).alias("m")).agg(
        F.sum("n").alias("n"), F.max("n").alias("peak_s"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    per_topic = per_min.groupBy("topic").agg(
        F.max("peak_s").alias("peak_per_s"),
        F.max("n").alias("peak_per_min"),
        F.sum("n").alias("messages"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    secs = seconds_between(F.col("last"), F.col("first"))
    return per_topic.select(
        "topic",
        F.col("peak_per_s").cast("long").alias("peak_per_s"),
        F.col("peak_per_min").cast("long").alias("peak_per_min"),
        F.when(secs > 0, F.col("messages") / secs).alias("mean_per_s"),
    )


def minute_spine(spark: SparkSession, lo_s: int, hi_s: int) -> DataFrame:
    """Every minute from ``lo_s`` to ``hi_s`` (epoch seconds), generated in
    parallel."""
    return spark.range(lo_s // 60, hi_s // 60 + 1).select(F.timestamp_seconds(F.col("id") * 60).alias("minute"))


def ingestion_availability(spark: SparkSession, base: str, objective: float = 0.999) -> DataFrame:
    """Share of the capture's minutes in which each topic received records.

    The minute spine runs from the first to the last arrival of the table;
    each topic gets every day of it, with zero live minutes where silent.
    The table is read once, into a small per-topic, per-minute table.
    """
    # Copies cannot add a live minute, so the minutes are taken without deduplication.
    msgs = web_events(spark, base).select("topic", "received_at")
    live = msgs.select("topic", truncate_seconds(F.col("received_at"), 60).alias("minute")).distinct().checkpoint(eager=True)
    bounds = live.agg(F.unix_seconds(F.min("minute")).alias("lo"), F.unix_seconds(F.max("minute")).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "topic string, day date, minutes bigint, live_minutes bigint, share double, met boolean")
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    per_day = minute_spine(spark, lo, hi).groupBy(F.to_date("minute").alias("day")).agg(F.count(F.lit(1)).alias("minutes"))
    days = F.sequence(F.to_date(F.timestamp_seconds(F.lit(lo))), F.to_date(F.timestamp_seconds(F.lit(hi))))
    topic_days = live.select("topic").distinct().select("topic", F.explode(days).alias("day"))
    live_per_day = live.groupBy("topic", F.to_date("minute").alias("day")).agg(F.count(F.lit(1)).alias("live_minutes"))
    out = (
        topic_days.join(per_day, "day")
        .join(live_per_day, ["topic", "day"], "left")
        .withColumn("live_minutes", F.coalesce("live_minutes", F.lit(0)).cast("long"))
        .withColumn("share", F.col("live_minutes") / F.col("minutes"))
    )
    return out.select("topic", "day", "minutes", "live_minutes", "share", (F.col("share") >= F.lit(objective)).alias("met"))


def partition_watermark_lag(spark: SparkSession, base: str, batch_s: int = BATCH_S, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """How far each partition's high-water mark runs ahead of the combined
    mark after each batch; the partition at zero is the one holding the
    combined watermark back."""
    marks = partition_watermarks(spark, base, batch_s, settings)
    lead = (F.unix_seconds("part_max") - F.unix_seconds("combined")).cast("long")
    return marks.where(F.col("combined").isNotNull()).select(
        "batch_start", "topic", "partition", lead.alias("lead_s"), (lead == F.lit(0)).alias("holding_back")
    )
