"""Automated visitors: who floods many postcodes at once, and the counts without them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.config import MESSAGE_KEY, PipelineSettings
from pageflow.functions.validation import is_valid
from pageflow.operators.dedup import distinct_messages
from pageflow.session import saved, slice_count
from pageflow.sources.tables import web_events

DEFAULT = PipelineSettings()
#: Page views in one minute that no person reaches by reading.
FLOOD_VIEWS = 30
#: Postcodes in one minute. A person is in one, and moves to a few at most.
FLOOD_POSTCODES = 5


def flooding_visitors(events: DataFrame, views: int = FLOOD_VIEWS, postcodes: int = FLOOD_POSTCODES) -> DataFrame:
    """Visitors with a minute of event time that has so many ``views`` in so many ``postcodes``.

    Both must hold in the same minute: a busy office behind one address stays in its postcode,
    and a traveller is slow. Minutes are those of the clock, so a flood that lasts for two
    minutes fills at least one of them. Per visitor: the first and last such minute and their
    number, the largest number of views and of postcodes in one, and the visitor's
    ``views`` altogether. Events without a visitor belong to nobody and are left out.

    Views are summed up per minute and postcode before they are shuffled, so that a robot with
    a third of all events is a small group.
    """
    minute = F.floor(F.col("timestamp") / F.lit(60))
    spread = events.where("user_id is not null").groupBy("user_id", minute.alias("minute"), "postcode").agg(F.count("*").alias("n"))
    minutes = spread.groupBy("user_id", "minute").agg(F.sum("n").alias("n"), F.count("*").alias("places"))
    flood = (F.col("n") >= views) & (F.col("places") >= postcodes)
    visitors = minutes.groupBy("user_id").agg(
        F.timestamp_seconds(F.min(F.when(flood, F.col("minute"))) * 60).alias("first_flood"),
        F.timestamp_seconds(F.max(F.when(flood, F.col("minute"))) * 60).alias("last_flood"),
        F.count_if(flood).alias("flood_minutes"),
        F.max(F.when(flood, F.col("n"))).alias("most_views"),
        F.max(F.when(flood, F.col("places"))).alias("most_postcodes"),
        F.sum("n").alias("views"),
    )
    return visitors.where("flood_minutes > 0")


def events_of_fast_visitors(events: DataFrame, views: int = FLOOD_VIEWS) -> DataFrame:
    """All events of the visitors who have ``views`` of them in some minute, copies included.

    Nobody else can flood: copies only add to a count. What is counted here are two numbers
    per event, so that messages need to be told from their copies for a few visitors only.
    """
    minute = F.floor(F.col("timestamp") / F.lit(60)).alias("minute")
    fast = events.where("user_id is not null").groupBy("user_id", minute).count().where(F.col("count") >= views)
    return events.join(saved(fast.select("user_id").distinct()), "user_id", "left_semi")


def without_visitors(events: DataFrame, visitors: DataFrame) -> DataFrame:
    """``events`` but for those of ``visitors``; events without a visitor stay."""
    return events.join(visitors.select("user_id"), "user_id", "left_anti").select(events.columns)


def bot_visitor_detection(spark: SparkSession, base: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Visitors of the web feed that flood postcodes, judged by valid messages, each once."""
    events = events_of_fast_visitors(web_events(spark, base).where(is_valid(settings)))
    # These short rows compress so well that Spark would join too many into one task.
    return flooding_visitors(distinct_messages(events.repartition(slice_count(spark), *MESSAGE_KEY)))
