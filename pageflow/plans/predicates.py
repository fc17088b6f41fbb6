"""Single validation rules and event time, each as its own query.

``validate_and_route`` applies the rules in order and reports the first
failure; these queries apply one rule alone, which is how a rule is checked
in isolation or tuned without the others masking its effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.config import PipelineSettings
from pageflow.functions.validation import is_blank
from pageflow.operators.dedup import distinct_messages
from pageflow.plans import feed
from pageflow.sources.tables import web_events

DEFAULT = PipelineSettings()
KEY = ["topic", "partition", "offset"]


def event_time(spark: SparkSession, base: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Event time taken from the payload's epoch seconds; the broker's
    arrival time is shown beside it but never used."""
    valid = feed.valid_messages(spark, base, settings)
    return valid.select(*KEY, "received_at", "timestamp", F.timestamp_seconds("timestamp").alias("event_time"))


def reject_blank_postcode(spark: SparkSession, base: str) -> DataFrame:
    """Messages whose postcode is null, empty or only white space."""
    return distinct_messages(web_events(spark, base).where(is_blank(F.col("postcode"))).select(*KEY, "postcode"))


def reject_old_timestamp(spark: SparkSession, base: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Messages stamped before the earliest valid time; the bound itself passes."""
    return distinct_messages(web_events(spark, base).where(F.col("timestamp") < F.lit(settings.earliest_valid_s)).select(*KEY, "timestamp"))


def reject_future_timestamp(spark: SparkSession, base: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Messages stamped more than the allowed drift past the clock."""
    latest = settings.clock_s() + settings.future_drift_s
    return distinct_messages(web_events(spark, base).where(F.col("timestamp") > F.lit(latest)).select(*KEY, "timestamp"))
