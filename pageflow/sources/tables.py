"""Readers for the captured feeds and the operational history tables.

Each reader names the columns it needs, so the Parquet scan reads only
those (``ReadSchema``) and filters reach the scan (``PushedFilters``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pageflow.session import use_utc

WEB_EVENTS = "pageview_events"
APP_MESSAGES = "pageview_messages"
LEGACY_LINES = "pageview_json_lines"
WRITER_SCHEMAS = "writer_schemas"
BATCH_PROGRESS = "batch_progress"
OFFSET_SAMPLES = "offset_samples"
OFFSET_COMMITS = "offset_commits"
METRIC_SAMPLES = "metric_samples"

# Explicit schemas: a stream must declare its schema, and batch reads check it.
SCHEMAS = {
    WEB_EVENTS: "topic string, partition int, offset bigint, received_at timestamp, "
    "user_id bigint, postcode string, webpage string, timestamp bigint",
    APP_MESSAGES: "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int",
    LEGACY_LINES: "topic string, partition int, offset bigint, received_at timestamp, value string",
    WRITER_SCHEMAS: "schema_id int, subject string, version int, schema string, registered_at timestamp",
    BATCH_PROGRESS: "run_id string, query_name string, batch_id bigint, stage string, batch_ts timestamp, "
    "input_rows bigint, output_rows bigint, duration_ms bigint, watermark timestamp",
    OFFSET_SAMPLES: "sampled_at timestamp, group_id string, topic string, partition int, "
    "log_end_offset bigint, committed_offset bigint",
    OFFSET_COMMITS: "group_id string, topic string, partition int, committed_at timestamp, batch_id bigint, next_offset bigint",
    METRIC_SAMPLES: "series string, instance string, sampled_at timestamp, value double",
}


def table_location(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """Reads one table of a capture folder, keeping only ``columns`` if given."""
    use_utc(spark)
    df = spark.read.schema(SCHEMAS[name]).parquet(table_location(base, name)) if name in SCHEMAS else spark.read.parquet(table_location(base, name))
    return df.select(*columns) if columns else df


def web_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, WEB_EVENTS)


def app_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, APP_MESSAGES)


def legacy_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, LEGACY_LINES)


def writer_schemas(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, WRITER_SCHEMAS)


def batch_progress(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, BATCH_PROGRESS)


def offset_samples(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, OFFSET_SAMPLES)


def offset_commits(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, OFFSET_COMMITS)


def metric_samples(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, METRIC_SAMPLES)
