"""Jobs on outputs that are already stored: recounting from the archive, and erasing visitors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.config import PipelineSettings
from pageflow.functions.render import EVENT_FIELDS, LATE_TAG, event_line
from pageflow.functions.validation import is_valid
from pageflow.functions.windows import with_window
from pageflow.operators.dedup import distinct_messages
from pageflow.plans import replay
from pageflow.plans.maintenance import purge_expired_days
from pageflow.session import saved, scratch_path
from pageflow.sinks.files import STORED, read_lines, write_lines
from pageflow.sources.tables import web_events
from pageflow.streaming.state import exists

DEFAULT = PipelineSettings()
_EVENT = "user_id bigint, postcode string, webpage string, timestamp bigint"
_COUNTS = "postcode string, window_start timestamp, window_end timestamp, count bigint"
_WINDOW = ["postcode", "window_start", "window_end"]


def parsed_lines(lines: DataFrame) -> DataFrame:
    """The events behind archive or dead-letter lines, beside each ``line``."""
    text = F.when(F.startswith("line", F.lit(LATE_TAG)), F.substr("line", F.lit(len(LATE_TAG) + 1))).otherwise(F.col("line"))
    return lines.withColumn("event", F.from_json(text, _EVENT)).select(*lines.columns, *(f"event.{name}" for name in EVENT_FIELDS))


# ---------------------------------------------------------------------------
# Aggregates: every merge writes the days it changes as a new version
# ---------------------------------------------------------------------------


def read_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """The counts of each day's newest version, with ``day`` and ``version``."""
    stored = spark.read.schema(f"{_COUNTS}, day date, version int").parquet(root)
    newest = stored.groupBy("day").agg(F.max("version").alias("version"))
    return stored.join(F.broadcast(newest), ["day", "version"]).select("day", "version", *_WINDOW, "count")


def write_aggregates(counts: DataFrame, root: str, version: int) -> None:
    dated = counts.select(*_WINDOW, "count", F.to_date("window_start").alias("day"), F.lit(version).alias("version"))
    dated.hint("rebalance", "day").write.mode("append").partitionBy("day", "version").parquet(root)


def merge_recount(spark: SparkSession, archive: str, aggregates: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Counts the archived lines anew and puts the counts that differ into the aggregates.

    Every valid line counts, however late it was. Returns the windows that changed with
    their ``old_count`` (0 if never published) and ``new_count``. Only days with changes get
    a new version; a second run finds none. Windows that the archive no longer holds stay.
    """
    events = parsed_lines(read_lines(spark, archive).select("line")).where(is_valid(settings))
    recount = with_window(events, settings.window_s).groupBy(_WINDOW).agg(F.count("*").alias("new_count"))
    published = read_aggregates(spark, aggregates)
    changed = saved(
        recount.join(published.select(*_WINDOW, F.col("count").alias("old_count")), _WINDOW, "left")
        .select(*_WINDOW, F.coalesce("old_count", F.lit(0)).alias("old_count"), "new_count")
        .where("old_count <> new_count")
    )
    last = published.agg(F.max("version")).first()[0] or 0
    days = changed.select(F.to_date("window_start").alias("day")).distinct()
    kept = published.join(F.broadcast(days), "day", "left_semi").join(changed, _WINDOW, "left_anti").select(*_WINDOW, "count")
    if not changed.isEmpty():
        # Stored first: the new version lies in the folder that it is made from.
        write_aggregates(saved(kept.union(changed.select(*_WINDOW, "new_count"))), aggregates, last + 1)
    return changed


def archive_recount_merge(spark: SparkSession, base: str, out: str | None = None, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Publishes the replay's counts, then corrects them from the raw archive it wrote.

    Where ``out`` already holds both, they are taken as they are.
    """
    out = out or scratch_path(spark, "recount")
    if not exists(spark, f"{out}/published"):
        write_aggregates(replay.pageview_window_replay(spark, base, f"{out}/replay", settings), f"{out}/published", 1)
    return merge_recount(spark, f"{out}/replay/raw", f"{out}/published", settings)


# ---------------------------------------------------------------------------
# Erasure
# ---------------------------------------------------------------------------


class DailyLines:
    """Line files in day folders under a new path, which only this object rewrites.

    The ``lines`` of a day should lie together, as each task adds a file to each day it holds.
    """

    def __init__(self, spark: SparkSession, name: str, lines: DataFrame, day_of: str = "received_at"):
        self.spark, self.name, self.path = spark, name, scratch_path(spark, name)
        dated = lines.select(F.to_date(day_of).cast("string").alias("dt"), "line")
        write_lines(dated, self.path, partition_cols=("dt",), compression=STORED)

    def read(self) -> DataFrame:
        return self.spark.read.schema("value string, dt string").text(self.path).withColumnRenamed("value", "line")

    def erase(self, visitors: Sequence[int]) -> DataFrame:
        """Removes the visitors' lines and returns ``output, day, removed, kept`` for each day.

        Days without such lines are not touched. A day left without lines loses its folder.
        """
        gone = F.coalesce(F.col("user_id").isin(list(visitors)), F.lit(False))
        judged = parsed_lines(self.read()).select("dt", "line", gone.alias("gone"))
        days = saved(judged.groupBy("dt").agg(F.count_if("gone").alias("removed"), F.count_if(~F.col("gone")).alias("kept")))
        hit = days.where("removed > 0")
        left = judged.where("not gone").join(F.broadcast(hit.select("dt")), "dt", "left_semi").select("dt", F.col("line").alias("value"))
        # The files read are those replaced, but only once all new ones are complete.
        writer = left.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", STORED)
        writer.partitionBy("dt").text(self.path)
        empty = [row["dt"] for row in hit.where("kept = 0").collect()]
        purge_expired_days(self.spark, self.path, empty, max(empty, default=""))
        return days.select(F.lit(self.name).alias("output"), F.to_date("dt").alias("day"), "removed", "kept")


def busiest_of(messages: DataFrame) -> list[int]:
    """The visitor with most of these messages, the smallest id among equals; none without visitors."""
    most = messages.where("user_id is not null").groupBy("user_id").count().orderBy(F.desc("count"), "user_id").first()
    return [most["user_id"]] if most else []


def busiest_visitor(spark: SparkSession, base: str) -> list[int]:
    """The visitor of the web feed with most distinct messages."""
    return busiest_of(distinct_messages(web_events(spark, base)))


def visitor_erasure(spark: SparkSession, base: str, visitors: Sequence[int] | None = None) -> DataFrame:
    """Stores the raw archive and dead letters of the web feed by day and erases visitors from both.

    Without ``visitors`` the busiest one is erased. Lines without a visitor id stay.
    """
    classified = replay.classified_messages(spark, base).drop("pos", "end_minute", "first_close", "first_expire")
    # Gathered by day once, for both outputs.
    classified = saved(classified.withColumn("dt", F.to_date("received_at")).hint("rebalance", "dt"))
    visitors = busiest_of(classified) if visitors is None else visitors
    raw = DailyLines(spark, "raw", classified.select("received_at", event_line().alias("line")))
    dead = DailyLines(spark, "dlq", replay.dead_letters_of(classified))
    return raw.erase(visitors).union(dead.erase(visitors))
