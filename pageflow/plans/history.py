"""One table of all visitors, brought up to date with each day's arrivals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.plans.visitors import unified_event_table
from pageflow.session import scratch_path
from pageflow.streaming.state import exists

_SUMS = "user_id bigint, postcode string, day date, views bigint, first_seen timestamp, last_seen timestamp"
_VISITORS = "user_id bigint, first_seen timestamp, last_seen timestamp, views bigint, active_days bigint, main_postcode string"
_LOADS = "version int, arrived date"


class VisitorTable:
    """The visitors known so far, stored under ``path`` with a new version for each day loaded.

    Beside the visitors lie their sums: a row for each postcode and another for each day
    of a visitor. A load adds the day's sums to them, so it never reads earlier events. It
    counts once its row in the list of loads is written; one that fails before is repeated
    and replaces what it left behind.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def loads(self) -> dict[dt.date, int]:
        """The days loaded, with the version that each one made."""
        path = f"{self.path}/loads"
        rows = self.spark.read.schema(_LOADS).parquet(path).collect() if exists(self.spark, path) else []
        return {row["arrived"]: row["version"] for row in rows}

    def load(self, events: DataFrame, arrived: dt.date) -> None:
        """Adds the events that arrived on a UTC day. A day that is in the table already changes nothing.

        Days may come in any order. Events without a visitor are left out.
        """
        done = self.loads()
        if arrived in done:
            return
        last = max(done.values(), default=0)
        start = F.lit(dt.datetime.combine(arrived, dt.time(), dt.timezone.utc))
        news = events.where((F.col("received_at") >= start) & (F.col("received_at") < start + F.expr("interval 1 day")) & F.col("user_id").isNotNull())
        by = ["user_id", "postcode", "day"]
        sums = (
            news.withColumn("day", F.to_date("event_time"))
            .groupingSets([["user_id", "postcode"], ["user_id", "day"]], *by)
            .agg(F.count("*").alias("views"), F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))
        )
        if last:
            sums = self._read("sums", _SUMS, last).unionByName(sums).groupBy(by).agg(
                F.sum("views").alias("views"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
            )
        sums.write.mode("overwrite").parquet(f"{self.path}/sums/{last + 1}")
        visitors = visitors_of(self._read("sums", _SUMS, last + 1))
        visitors.write.mode("overwrite").parquet(f"{self.path}/visitors/{last + 1}")
        self.spark.createDataFrame([(last + 1, arrived)], _LOADS).coalesce(1).write.mode("append").parquet(f"{self.path}/loads")

    def read(self) -> DataFrame:
        """The visitors after the last load."""
        last = max(self.loads().values(), default=0)
        return self._read("visitors", _VISITORS, last) if last else self.spark.createDataFrame([], _VISITORS)

    def _read(self, part: str, schema: str, version: int) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{part}/{version}")


def visitors_of(sums: DataFrame) -> DataFrame:
    """One row per visitor from the sums by postcode and by day."""
    of_postcode = F.col("day").isNull()
    most = F.min(F.when(of_postcode, F.struct((-F.col("views")).alias("fewer"), "postcode")))
    return sums.groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum(F.when(of_postcode, F.col("views"))).alias("views"),
        F.count("day").alias("active_days"),
        most["postcode"].alias("main_postcode"),
    )


def visitor_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Loads all feeds' clean events day by day and returns the visitors.

    A visitor whose ``active_days`` exceed 1 has returned. The main postcode is that of
    most views, the smallest among equals. With the same ``out``, a later run adds new days.
    """
    events = unified_event_table(spark, base)
    table = VisitorTable(spark, out or scratch_path(spark, "visitors"))
    days = events.select(F.to_date("received_at").alias("arrived")).distinct().collect()
    for arrived in sorted(row["arrived"] for row in days):
        table.load(events, arrived)
    return table.read()
