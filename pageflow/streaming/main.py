"""Command line of the streaming job; ``count_pageviews.py`` at the top of the repository starts it."""

from __future__ import annotations

import argparse
import datetime as dt
from dataclasses import replace

from pyspark.sql import SparkSession

from pageflow.config import WINDOW_MINUTES, KafkaSettings, PipelineSettings
from pageflow.session import share_library
from pageflow.streaming import job


def parse(args: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Counts page views per postcode and window.")
    parser.add_argument("--topic", required=True, help="one topic, or several joined by commas")
    parser.add_argument("--partitions", required=True, type=int, help="number of partitions of each topic")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="Kafka bootstrap servers")
    source.add_argument("--captured", help="file or folder of recorded messages")
    parser.add_argument("--group", help="consumer group to take over from, in the first run only")
    parser.add_argument("--group-offsets", help="Parquet table of the offsets that groups committed")
    parser.add_argument("--starting-offsets", default="earliest", help="for the first run only")
    parser.add_argument("--schemas", required=True, help="Parquet table of writer schemas")
    parser.add_argument("--output", required=True, help="folder of the state, the checkpoint and all outputs not named below")
    parser.add_argument("--raw", help="folder of the raw archive")
    parser.add_argument("--aggregated", help="folder of the counts")
    parser.add_argument("--dead-letter", help="folder of rejected and too late events")
    parser.add_argument("--window-minutes", type=int, default=WINDOW_MINUTES)
    parser.add_argument("--clock", type=dt.datetime.fromisoformat, help="time to judge recorded messages by, e.g. 2024-05-08T00:00:00Z (default: now)")
    parser.add_argument("--drain", action="store_true", help="stop at the end of the input and emit the windows still open")
    options = parser.parse_args(args)
    if bool(options.group) != bool(options.group_offsets):
        parser.error("--group and --group-offsets belong together")
    return options


def main(spark: SparkSession, options: argparse.Namespace) -> None:
    source = options.captured or KafkaSettings(options.servers, options.topic, options.starting_offsets)
    partitions = [(topic, p) for topic in options.topic.split(",") for p in range(options.partitions)]
    settings = PipelineSettings(window_minutes=options.window_minutes, as_of_s=options.clock and int(options.clock.timestamp()))
    named = {name: path for name in ("raw", "aggregated", "dead_letter") if (path := getattr(options, name))}
    paths = replace(job.stream_paths(options.output), **named)
    starts = job.committed_offsets(spark.read.parquet(options.group_offsets), options.group) if options.group else None
    run = job.run_to_end if options.drain else job.start_stream
    started = run(spark, source, lambda: spark.read.parquet(options.schemas), paths, partitions, settings, group_offsets=starts)
    if not options.drain:
        started.awaitTermination()


def start() -> None:
    options = parse()
    spark = SparkSession.builder.appName("pageview-window-counts").getOrCreate()
    share_library(spark)
    main(spark, options)
