"""Plain event-time counting with Spark's own watermark.

For consumers that need neither late corrections nor dead-lettered late
rows: validate, then ``withWatermark`` and a tumbling-window count in
append mode. Each window is emitted once, when the watermark passes its end
plus the lateness allowance; rows later than that are dropped by Spark and
only counted in the query's progress. The corrected, dead-lettering job is
``streaming.job``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.config import PipelineSettings
from pageflow.functions.validation import is_valid


def watermarked_counts(events: DataFrame, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """Counts valid events per postcode and window of a streaming DataFrame
    with the event columns ``postcode`` and ``timestamp`` (epoch seconds)."""
    valid = events.where(is_valid(settings)).withColumn("event_time", F.timestamp_seconds("timestamp"))
    delay = settings.out_of_orderness_s + settings.allowed_lateness_s
    return (
        valid.withWatermark("event_time", f"{delay} seconds")
        .groupBy("postcode", F.window("event_time", f"{settings.window_minutes} minutes"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select("postcode", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "count")
    )
