"""Moving a topic to another number of partitions, with its consumer group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.config import MESSAGE_KEY
from pageflow.operators.scan import prefix_scan, rank_in_order
from pageflow.session import saved, scratch_path
from pageflow.sources.tables import APP_MESSAGES, OFFSET_COMMITS, SCHEMAS, app_messages, offset_commits, table_location
from pageflow.streaming.job import committed_offsets


def new_places(messages: DataFrame, starts: DataFrame, partitions: int) -> DataFrame:
    """Where each message goes: ``new_partition``, ``new_offset``, and whether it is still ``unread``.

    ``starts`` (``topic, partition, start``) says where the group's next message is; a
    partition without a row is unread. Equal keys share a partition, and messages without
    a key spread over all. What the group has read comes first in each new partition. Then
    messages follow their arrival, and never overtake one from their own old partition.
    """
    place = F.when(F.col("key").isNull(), F.xxhash64("partition", "offset")).otherwise(F.xxhash64("key"))
    # One row per old partition, of which there are never many.
    slim = messages.join(F.broadcast(starts), ["topic", "partition"], "left").select(
        *MESSAGE_KEY,
        "timestamp",
        F.pmod(place, F.lit(partitions)).cast("int").alias("new_partition"),
        F.coalesce(F.col("offset") >= F.col("start"), F.lit(True)).alias("unread"),
    )
    slim = slim.dropDuplicates([*MESSAGE_KEY])
    # The broker's clock may step back, so each message counts as no earlier than those before it.
    timed = prefix_scan(slim, ["offset"], {"arrived": ("max", "timestamp")}, ["topic", "partition"], inclusive=True)
    ranked = rank_in_order(timed, ["unread", "arrived", "partition", "offset"], ["topic", "new_partition"], "new_offset")
    return ranked.select(*MESSAGE_KEY, "new_partition", (F.col("new_offset") - 1).alias("new_offset"), "unread")


def group_starts(places: DataFrame, group: str, partitions: int) -> DataFrame:
    """The group's commit for every new partition, also for those without messages."""
    read = places.groupBy("topic", F.col("new_partition").alias("partition")).agg(F.count_if(~F.col("unread")).alias("next_offset"))
    every = places.select("topic").distinct().withColumn("partition", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))))
    return every.join(read, ["topic", "partition"], "left").select(
        F.lit(group).alias("group_id"),
        "topic",
        "partition",
        F.current_timestamp().alias("committed_at"),
        F.lit(None).cast("bigint").alias("batch_id"),
        F.coalesce("next_offset", F.lit(0)).alias("next_offset"),
    )


def topic_migration(spark: SparkSession, base: str, partitions: int = 12, group: str = "pv-minute-counter-old", out: str | None = None) -> DataFrame:
    """Copies the captured app topic to topics of ``partitions`` partitions and returns each message's new place.

    ``out`` then holds the records and the group's commits as tables like those read, so the
    streaming job can take over from there. The records keep their topic's name, their time,
    key and value. Each carries its offset, so their order in the files doesn't matter.
    """
    out = out or scratch_path(spark, "migrated")
    messages = app_messages(spark, base)
    places = saved(new_places(messages, committed_offsets(offset_commits(spark, base), group), partitions))
    # Values cross the network once, in this join.
    moved = messages.dropDuplicates([*MESSAGE_KEY]).join(places, [*MESSAGE_KEY])
    moved = moved.drop("partition", "offset").withColumnsRenamed({"new_partition": "partition", "new_offset": "offset"})
    columns = spark.createDataFrame([], SCHEMAS[APP_MESSAGES]).columns
    moved.select(columns).write.parquet(table_location(out, APP_MESSAGES))
    group_starts(places, group, partitions).write.parquet(table_location(out, OFFSET_COMMITS))
    return places
