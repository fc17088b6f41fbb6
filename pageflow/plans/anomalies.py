"""Postcodes whose page views surge or collapse against their usual daily course."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageflow.plans.feed import valid_messages

#: The usual course is the median of the same hour on up to so many days before.
DAYS_BEFORE = 28
#: How many standard deviations, and how many times more or less, make an anomaly.
DEVIATIONS = 5.0
TIMES = 2.0
_HOUR_S = 3600


def whole_hours(hourly: DataFrame) -> DataFrame:
    """``postcode, hour, views`` with the hours without views, from each postcode's first hour on.

    The last hour of all is left out, as it may not be over.
    """
    hour = F.unix_seconds("hour")
    last = hourly.agg(F.max(hour).alias("last"))
    spans = hourly.groupBy("postcode").agg(F.min(hour).alias("first")).join(F.broadcast(last), F.col("first") < F.col("last"))
    every = spans.select("postcode", F.explode(F.sequence("first", F.col("last") - _HOUR_S, F.lit(_HOUR_S))).alias("s"))
    every = every.select("postcode", F.timestamp_seconds("s").alias("hour"))
    return every.join(hourly, ["postcode", "hour"], "left").fillna(0, ["views"])


def anomalies(hourly: DataFrame, deviations: float = DEVIATIONS, times: float = TIMES) -> DataFrame:
    """The hours that differ from what the postcode usually has at that time of day.

    Counts vary as much as their size, so the square roots of ``views`` and ``usual`` are
    compared: there every postcode, large or small, has the same spread. ``score`` is the
    difference in standard deviations, negative for a collapse. Fewer days before make the
    usual course less certain and the score smaller. A postcode's first day has no score.
    """
    seconds = F.unix_seconds("hour")
    days = Window.partitionBy("postcode", F.pmod(seconds, F.lit(86400))).orderBy(seconds)
    before = F.sort_array(F.collect_list("views").over(days.rangeBetween(-DAYS_BEFORE * 86400, -1)))
    n = F.size("before")
    middle = (F.get("before", F.floor((n - 1) / 2).cast("int")) + F.get("before", F.floor(n / 2).cast("int"))) / 2
    scored = whole_hours(hourly).withColumn("before", before).where(n > 0).withColumn("usual", middle)
    gap = 2 * (F.sqrt(F.col("views") + 0.375) - F.sqrt(F.col("usual") + 0.375))
    scored = scored.withColumn("score", gap / F.sqrt(1 + 1 / n)).where(F.abs("score") >= deviations)
    surge, collapse = F.col("views") >= F.col("usual") * times, F.col("views") * times <= F.col("usual")
    kind = F.when(F.col("score") > 0, F.when(surge, "surge")).when(collapse, "collapse")
    return scored.select("postcode", "hour", "views", "usual", "score", kind.alias("kind")).where("kind is not null")


def postcode_traffic_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """The anomalies among the web feed's valid page views.

    Views count in the hour in which they arrived, since some carry a wrong time.
    """
    arrived = F.date_trunc("hour", "received_at").alias("hour")
    return anomalies(valid_messages(spark, base).groupBy("postcode", arrived).agg(F.count("*").alias("views")))
