"""Page views of all three feeds as one clean table, and what visitors do in them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageflow.config import MESSAGE_KEY, PipelineSettings
from pageflow.functions.validation import is_valid
from pageflow.operators.dedup import distinct_messages
from pageflow.plans.legacy import parse_lines
from pageflow.session import scratch_path
from pageflow.sources.avro import decode_records
from pageflow.sources.tables import app_messages, legacy_lines, web_events, writer_schemas
from pageflow.streaming.state import exists

DEFAULT = PipelineSettings()
#: A payload that comes again within so many seconds was resent by its producer.
RESEND_S = 1
#: A visitor who does nothing for longer than this starts a new session.
SESSION_GAP_S = 1800
_PAYLOAD = ["user_id", "postcode", "webpage", "timestamp"]
_SLICE_US = 60_000_000


def valid_events(spark: SparkSession, base: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Distinct valid messages of the web, app and legacy feeds, with their ``feed``."""
    app = decode_records(app_messages(spark, base), writer_schemas(spark, base)).where(F.col("error").isNull())
    feeds = {
        "web": web_events(spark, base),
        "app": app.withColumn("received_at", F.col("broker_time")),
        "legacy": parse_lines(legacy_lines(spark, base)).where("parse_ok"),
    }
    rows = [df.where(is_valid(settings)).select(F.lit(name).alias("feed"), *MESSAGE_KEY, "received_at", *_PAYLOAD) for name, df in feeds.items()]
    return distinct_messages(reduce(DataFrame.unionByName, rows))


def without_resends(events: DataFrame, within_s: int = RESEND_S) -> DataFrame:
    """Drops each event whose payload came before it in its partition.

    The earlier message has a smaller offset and arrived at most ``within_s`` seconds
    before. Equal payloads are compared within a minute of arrival, and those at its
    end also with the next minute, so that one flooding payload fills no task.
    """
    within = within_s * 1_000_000
    arrived = F.unix_micros("received_at")
    slice_no = F.floor(arrived / F.lit(_SLICE_US))
    next_too = F.floor((arrived + F.lit(within)) / F.lit(_SLICE_US))
    placed = events.withColumn("own", slice_no).withColumn("slice", F.explode(F.sequence(slice_no, next_too)))
    before = Window.partitionBy("topic", "partition", *_PAYLOAD, "slice").orderBy(arrived).rangeBetween(-within, Window.currentRow)
    first = placed.withColumn("first", F.min("offset").over(before))
    return first.where("own = slice and first = offset").drop("own", "slice", "first")


def unified_event_table(spark: SparkSession, base: str, out: str | None = None, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Adds the feeds' clean events to a table in folders by UTC day of event time.

    Only messages that the table doesn't have yet are appended, so another run over
    the same feeds adds nothing, and one over longer feeds adds what is new.
    """
    out = out or scratch_path(spark, "unified-events")
    events = without_resends(valid_events(spark, base, settings)).select(
        "feed", *MESSAGE_KEY, "received_at", F.timestamp_seconds("timestamp").alias("event_time"), "user_id", "postcode", "webpage"
    )
    events = events.withColumn("day", F.to_date("event_time"))
    if exists(spark, out):
        known = spark.read.schema(events.schema).parquet(out).select("day", *MESSAGE_KEY)
        events = events.join(known, ["day", *MESSAGE_KEY], "left_anti").select(events.columns)
    # Few files of even size per day, also where one day has most of the events.
    events.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(out)
    return spark.read.schema(events.schema).parquet(out).drop("day")


def sessions_of(events: DataFrame, gap_s: int = SESSION_GAP_S, marks: dict[str, Column] | None = None) -> DataFrame:
    """One row per session, with its first and last view as structs ``entry`` and ``exit``.

    Views of one visitor within the same ``gap_s`` seconds of the clock are always in one
    session. They are summed up first, inside the tasks that read them, so that even a
    robot's views become at most one row per gap before they meet. ``marks`` adds the
    order of the first and last view for which a condition holds (``first_x``, ``last_x``),
    or null. Events without a visitor are left out.
    """
    order = ["event_time", "received_at", *MESSAGE_KEY]
    marks = marks or {}
    view = F.struct(*order, "webpage", "postcode")
    at = F.struct(*order)
    part = F.floor(F.unix_seconds("event_time") / F.lit(max(1, gap_s)))
    firsts = {"entry": view} | {f"first_{name}": F.when(condition, at) for name, condition in marks.items()}
    lasts = {"exit": view} | {f"last_{name}": F.when(condition, at) for name, condition in marks.items()}
    spells = events.where("user_id is not null").groupBy("user_id", part.alias("part")).agg(
        *(F.min(column).alias(name) for name, column in firsts.items()),
        *(F.max(column).alias(name) for name, column in lasts.items()),
        F.count("*").alias("views"),
        F.collect_set("feed").alias("feeds"),
    )
    in_order = Window.partitionBy("user_id").orderBy("part")
    since = F.unix_seconds("entry.event_time") - F.unix_seconds(F.lag("exit.event_time").over(in_order))
    numbered = spells.withColumn("starts", F.coalesce(since > gap_s, F.lit(True)).cast("int")).withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("user_id", "session").agg(
        *(F.min(name).alias(name) for name in firsts),
        *(F.max(name).alias(name) for name in lasts),
        F.sum("views").alias("views"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("feeds")))).alias("feeds"),
    )


def visitor_sessions(spark: SparkSession, base: str, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Each visitor's sessions over all feeds: their length, entry page and exit page."""
    return sessions_of(unified_event_table(spark, base), gap_s).select(
        "user_id",
        F.col("entry.event_time").alias("session_start"),
        F.col("exit.event_time").alias("session_end"),
        "views",
        "feeds",
        F.col("entry.webpage").alias("entry_page"),
        F.col("exit.webpage").alias("exit_page"),
    )


def section(webpage: str = "webpage") -> Column:
    """The part of an address between its first slash and the next slash, dot or question mark."""
    return F.when(F.contains(F.col(webpage), F.lit("/")), F.regexp_extract(webpage, r"(?s)\A[^/]*/([^/.?]*)", 1))


def checkout_funnel(spark: SparkSession, base: str, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Sessions per day and entry postcode, those that see a product, and those that go on to the checkout."""
    marks = {name: section() == name for name in ("products", "checkout")}
    sessions = sessions_of(unified_event_table(spark, base), gap_s, marks)
    counted = sessions.groupBy(F.to_date("entry.event_time").alias("day"), F.col("entry.postcode").alias("postcode")).agg(
        F.count("*").alias("sessions"),
        F.count("first_products").alias("products"),
        F.count_if(F.col("last_checkout") > F.col("first_products")).alias("checkout"),
    )
    return counted.withColumn("checkout_rate", F.try_divide("checkout", "products"))
