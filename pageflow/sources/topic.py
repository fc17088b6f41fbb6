"""The page-view topic as a source and a sink.

On a cluster the topic is Kafka: ``kafka_options`` builds the reader and
writer options (SASL/PLAIN credentials from the environment first). Where
no broker is reachable, a captured topic is a Parquet table with the same
columns, read as a file stream in arrival order. Both give the same
DataFrame columns: ``key, value, topic, partition, offset, timestamp``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.config import KafkaSettings
from pageflow.session import is_file
from pageflow.sources.tables import APP_MESSAGES, SCHEMAS


def kafka_options(settings: KafkaSettings) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``.

    With a checkpoint, Spark resumes from the offsets it committed there;
    ``startingOffsets`` applies only to a query's first run.
    """
    user = os.environ.get("KAFKA_SASL_USERNAME", settings.sasl_username)
    password = os.environ.get("KAFKA_SASL_PASSWORD", settings.sasl_password)
    opts = {
        "kafka.bootstrap.servers": settings.bootstrap_servers,
        "subscribe": settings.topic,
        "startingOffsets": settings.starting_offsets,
        "failOnDataLoss": "true",
        "includeHeaders": "false",
    }
    if user is not None and password is not None:
        escaped = password.replace("\\", "\\\\").replace('"', '\\"')
        opts.update(
            {
                "kafka.security.protocol": "SASL_PLAINTEXT",
                "kafka.sasl.mechanism": "PLAIN",
                "kafka.sasl.jaas.config": (
                    "org.apache.kafka.common.security.plain.PlainLoginModule required "
                    f'username="{user}" password="{escaped}";'
                ),
            }
        )
    opts.update(settings.extra)
    return opts


def offsets_json(starts: DataFrame, partitions: Sequence[tuple[str, int]]) -> str:
    """Kafka's starting offsets: those of ``starts``, and the earliest elsewhere."""
    offsets: dict[str, dict[str, int]] = {}
    for topic, partition in partitions:
        offsets.setdefault(topic, {})[str(partition)] = -2  # Kafka's number for the earliest
    for row in starts.collect():
        offsets.setdefault(row["topic"], {})[str(row["partition"])] = row["start"]
    return json.dumps(offsets)


def topic_stream(
    spark: SparkSession,
    source: str | KafkaSettings,
    max_files_per_trigger: int | None = None,
    starts: DataFrame | None = None,
    partitions: Sequence[tuple[str, int]] = (),
) -> DataFrame:
    """Streams topic records from Kafka, or from a folder of captured record
    files with the topic's fixed schema. A new query starts at the earliest
    record, or at ``starts`` (``topic, partition, start``); a restarted one
    continues from its checkpoint. ``partitions`` are all that Kafka should read."""
    if isinstance(source, KafkaSettings):
        if starts is not None:
            source = replace(source, starting_offsets=offsets_json(starts, partitions))
        return spark.readStream.format("kafka").options(**kafka_options(source)).load()
    reader = spark.readStream.schema(SCHEMAS[APP_MESSAGES])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_file(spark, source):
        # A file stream watches a folder; a single captured file is read as
        # the one matching file of its folder.
        folder, name = source.rstrip("/").rsplit("/", 1)
        records = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        records = reader.parquet(source)
    if starts is None:
        return records
    # One row per partition of the topic, of which there are never many.
    begun = records.join(F.broadcast(starts), ["topic", "partition"], "left").where("start is null or offset >= start")
    return begun.select(records.columns)


def publish_records(records: DataFrame, target: str | KafkaSettings) -> None:
    """Writes ``key, value`` records to a topic (Kafka) or a topic table.

    Both writes raise on failure, so a failed publish fails the job.
    """
    if isinstance(target, KafkaSettings):
        opts = {k: v for k, v in kafka_options(target).items() if k.startswith("kafka.")}
        records.write.format("kafka").options(**opts).option("topic", target.topic).save()
        return
    records.write.mode("append").parquet(target)
