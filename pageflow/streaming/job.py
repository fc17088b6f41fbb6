"""The production job: count page views per postcode and minute from the
app topic, with 30 s of grace for late rows, as a restartable stream.

One ``foreachBatch`` query does, for micro-batch ``n``:

1. decode the batch once (persisted for the batch's lifetime) and write
   undecodable records with their bytes to the quarantine;
2. write every decoded event to the raw archive as a JSON line;
3. validate, and classify each valid row against the combined high-water
   mark it meets on arrival: the minimum over the topic partitions of the
   largest valid event time each has delivered, seeded from state version
   ``n - 1``. No row-by-row scan is needed: per partition and event-time
   minute the batch's first arrivals are aggregated, and a row is late
   exactly when every partition's first arrival reaching its threshold
   precedes it (``operators/lateness.py``);
4. write rejects and too-late rows to the dead-letter output;
5. merge the counted rows into the open windows (a union and a sum), emit
   each window's first line once the mark passes its end, and one
   correction per late row carrying the new total;
6. drop windows whose grace period is over and write state version ``n``;
7. write the rows in and out of each stage to the progress table, which the
   throughput and commit queries read, and only then the commit marker.

Every output of batch ``n`` is a ``batch_id=n`` folder written in overwrite
mode, so a batch replayed after a failure replaces its own output and
nothing is lost or repeated. If it failed after its commit marker, there is
nothing left to do. Readers take only committed batches.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pageflow.config import (
    CLASS_LATE_ACCEPTED,
    CLASS_ON_TIME,
    CLASS_TOO_LATE,
    MESSAGE_ARRIVAL_ORDER,
    REASON_TOO_LATE,
    KafkaSettings,
    PipelineSettings,
    StreamPaths,
)
from pageflow.functions.render import event_line, late_line, window_line
from pageflow.functions.validation import reject_reason
from pageflow.operators.emissions import expand_corrections
from pageflow.operators.lateness import BROADCAST_MINUTES, combined_class, combined_thresholds
from pageflow.session import scratch_path, use_utc
from pageflow.sinks.files import batch_folder, read_lines, write_lines
from pageflow.sources.avro import PAGEVIEW_SUBJECT, decode_records
from pageflow.sources.tables import BATCH_PROGRESS, SCHEMAS, app_messages, offset_commits, table_location, writer_schemas
from pageflow.sources.topic import topic_stream
from pageflow.streaming import state

# Counts of each batch (quarantined, decoded, rejected, too late) are kept
# beside its state version as a one-row report.

ORDER = ["broker_time", "topic", "partition", "offset"]
assert tuple(o if o != "broker_time" else "timestamp" for o in ORDER) == MESSAGE_ARRIVAL_ORDER


class WindowCountBatch:
    """The per-batch function given to ``foreachBatch``.

    ``registry`` is called for each batch, so that schemas registered while the
    job runs are known as soon as messages use them.
    """

    def __init__(
        self,
        registry: Callable[[], DataFrame],
        paths: StreamPaths,
        partitions: list[tuple[str, int]],
        settings: PipelineSettings,
        query_name: str,
        subject: str = PAGEVIEW_SUBJECT,
    ):
        self.registry = registry
        self.query_name = query_name
        self.run_id = str(uuid.uuid4())
        self.paths = paths
        self.partitions = sorted({(str(t), int(p)) for t, p in partitions})
        self.settings = settings
        self.subject = subject
        self.versions: list[int] = []  # state versions that this run wrote and still keeps

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        use_utc(spark)
        s = self.settings
        n = int(batch_id)
        if state.is_committed(spark, self.paths.state, n):
            return  # the run before stopped after this batch was complete
        self.batch_ts = _now()
        decoded = decode_records(batch, self.registry(), self.subject).persist()
        try:
            self._run(spark, decoded, n, s)
        finally:
            decoded.unpersist()

    def _run(self, spark: SparkSession, decoded: DataFrame, n: int, s: PipelineSettings) -> None:
        p = self.paths
        key = ["topic", "partition", "offset"]
        q_obs = Observation(f"quarantine-{n}")
        bad = decoded.where(F.col("error").isNotNull()).observe(q_obs, F.count(F.lit(1)).alias("n"))
        bad.select(*key, "broker_time", "value", F.col("error").alias("reason")).write.mode("overwrite").parquet(batch_folder(p.quarantine, n))

        ok = decoded.where(F.col("error").isNull())
        d_obs = Observation(f"decoded-{n}")
        write_lines(ok.observe(d_obs, F.count(F.lit(1)).alias("n")).withColumn("line", event_line()), batch_folder(p.raw, n))
        self._q_obs, self._d_obs = q_obs, d_obs

        routed = ok.withColumn("reason", reject_reason(s))
        width = s.window_s
        valid = (
            routed.where(F.col("reason").isNull())
            .withColumn("window_start_s", F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(width)))
            .withColumn("window_end_s", F.col("window_start_s") + F.lit(width))
            .withColumn("end_minute", (F.col("window_end_s") / F.lit(60)).cast("long"))
            .withColumn("pos", F.struct(*[F.col(c) for c in ORDER]))
        )

        prev_version = state.latest_before(spark, p.state, n)
        marks_df, windows_df = state.load(spark, p.state, prev_version)
        marks = {(r["topic"], int(r["partition"])): r["mark_s"] for r in marks_df.collect()}
        # One small job gives both the partitions this batch delivered and
        # their marks after it.
        batch_marks = {(r["topic"], int(r["partition"])): r["mark_s"] for r in valid.groupBy("topic", "partition").agg(F.max("timestamp").alias("mark_s")).collect()}
        parts = sorted(set(self.partitions) | set(marks) | set(batch_marks))

        release = None
        if batch_marks:
            table, size, release = combined_thresholds(valid.select("topic", "partition", "timestamp", "pos"), "pos", s, parts, marks, s.window_minutes)
            side = F.broadcast(table) if size <= BROADCAST_MINUTES else table
            classified = valid.join(side, "end_minute", "left").withColumn("class", combined_class(F.col("pos")))
        else:
            classified = valid.withColumn("class", F.lit(CLASS_ON_TIME))
        classified = classified.drop("value", "key").persist()
        try:
            self._emit(spark, routed, classified, windows_df, marks, batch_marks, parts, n, s)
        finally:
            classified.unpersist()
            if release is not None:
                release()

    def _emit(self, spark, routed, classified, windows_df, marks, batch_marks, parts, n, s) -> None:
        p = self.paths
        key = ["topic", "partition", "offset"]
        width = s.window_s

        # Dead letters: rejects and too-late rows, one output.
        r_obs, l_obs = Observation(f"rejected-{n}"), Observation(f"too-late-{n}")
        rejects = routed.where(F.col("reason").isNotNull()).observe(r_obs, F.count(F.lit(1)).alias("n"))
        late = classified.where(F.col("class") == CLASS_TOO_LATE).observe(l_obs, F.count(F.lit(1)).alias("n"))
        dead = rejects.select(*key, "reason", event_line().alias("line")).unionByName(
            late.select(*key, F.lit(REASON_TOO_LATE).alias("reason"), late_line(event_line()).alias("line"))
        )
        write_lines(dead, batch_folder(p.dead_letter, n))

        # Window counts of this batch, merged into the open windows.
        batch_counts = classified.where(F.col("class") != CLASS_TOO_LATE).groupBy("postcode", "window_start_s").agg(
            F.count_if(F.col("class") == CLASS_ON_TIME).alias("on_time"),
            F.count_if(F.col("class") == CLASS_LATE_ACCEPTED).alias("batch_late"),
        )
        prior = windows_df.select("postcode", "window_start_s", F.col("on_time").alias("prev_on_time"), F.col("late").alias("prev_late"), "emitted")
        merged = (
            prior.join(batch_counts, ["postcode", "window_start_s"], "full")
            .fillna(0, ["prev_on_time", "prev_late", "on_time", "batch_late"])
            .fillna(False, ["emitted"])
            .withColumn("on_time", F.col("prev_on_time") + F.col("on_time"))
            .withColumn("late", F.col("prev_late") + F.col("batch_late"))
            .persist()
        )
        try:
            # The mark after the batch decides which windows close and expire.
            new_marks = {k: max(v for v in (marks.get(k), batch_marks.get(k)) if v is not None) for k in set(marks) | set(batch_marks)}
            after = min(int(new_marks[k]) for k in parts) if parts and all(k in new_marks for k in parts) else None
            closes = F.lit(False) if after is None else F.lit(after) >= F.col("window_start_s") + F.lit(width + s.close_after_s)
            first = merged.where((F.col("on_time") > 0) & ~F.col("emitted") & closes).select("postcode", "window_start_s", F.col("on_time").alias("count"))
            # One correction per late row of this batch, numbered after the
            # window's earlier corrections.
            base = merged.withColumn("start", F.col("on_time") + F.col("prev_late"))
            corrections = expand_corrections(base, ["postcode", "window_start_s"], "start", "batch_late").select("postcode", "window_start_s", "count")
            lines = first.unionByName(corrections)
            lines = lines.withColumn("window_start", F.timestamp_seconds("window_start_s")).withColumn(
                "window_end", F.timestamp_seconds(F.col("window_start_s") + F.lit(width))
            )
            a_obs = Observation(f"aggregated-{n}")
            write_lines(lines.observe(a_obs, F.count(F.lit(1)).alias("n")).withColumn("line", window_line()), batch_folder(p.aggregated, n))

            commit_start = _now()
            expired = F.lit(False) if after is None else F.lit(after) >= F.col("window_start_s") + F.lit(width + s.expire_after_s)
            kept = merged.withColumn("emitted", F.col("emitted") | ((F.col("on_time") > 0) & closes)).where(~expired)
            marks_out = spark.createDataFrame([(t, int(pn), int(v)) for (t, pn), v in sorted(new_marks.items())], state.MARKS_SCHEMA)
            state.save(spark, p.state, n, marks_out, kept)
            counts = [_observed(o) for o in (self._q_obs, self._d_obs, r_obs, l_obs)]
            report = spark.createDataFrame(
                [(n, *counts)],
                "batch_id bigint, quarantined bigint, decoded bigint, rejected bigint, too_late bigint",
            )
            report.drop("batch_id").write.mode("overwrite").parquet(batch_folder(_reports(p), n))
            self._log_progress(spark, n, *counts, _observed(a_obs), after, _now() - commit_start)
            state.commit(spark, p.state, n)
            self.versions.append(n)
            if len(self.versions) > 2:
                state.discard(spark, p.state, self.versions.pop(0))
        finally:
            merged.unpersist()

    def _log_progress(self, spark, n, quarantined, decoded, rejected, too_late, lines, mark_s, commit_time) -> None:
        read, valid, dead = quarantined + decoded, decoded - rejected, rejected + too_late
        stages = {
            "source": (read, read),
            "decode": (read, decoded),
            "validate": (decoded, valid),
            "window": (valid, lines),
            "raw_sink": (decoded, decoded),
            "agg_sink": (lines, lines),
            "dlq_sink": (dead, dead),
            "commit": (None, None),
        }
        mark = None if mark_s is None else dt.datetime.fromtimestamp(mark_s, dt.timezone.utc)
        commit_ms = int(commit_time.total_seconds() * 1000)
        rows = [
            (self.run_id, self.query_name, n, stage, self.batch_ts, *io, commit_ms if stage == "commit" else None, mark if stage == "window" else None)
            for stage, io in stages.items()
        ]
        _write_progress(spark, self.paths, n, rows)


def _write_progress(spark: SparkSession, paths: StreamPaths, n: int, rows: list[tuple]) -> None:
    """Replaces the batch's rows in the progress table, so that a retried batch counts once."""
    progress = spark.createDataFrame(rows, SCHEMAS[BATCH_PROGRESS]).drop("batch_id")
    progress.coalesce(1).write.mode("overwrite").parquet(batch_folder(paths.progress, n))


def _reports(paths: StreamPaths) -> str:
    return f"{paths.state.rstrip('/')}/reports"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _observed(obs: Observation) -> int:
    return int(obs.get["n"])


def start_stream(
    spark: SparkSession,
    source: str | KafkaSettings,
    registry: Callable[[], DataFrame],
    paths: StreamPaths,
    partitions: list[tuple[str, int]],
    settings: PipelineSettings = PipelineSettings(),
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    query_name: str = "pageview-window-counts",
    processor_class: type = None,
    group_offsets: DataFrame | None = None,
):
    """Starts the job. ``registry`` returns the current table of writer schemas.
    ``group_offsets`` (``topic, partition, start``) says where a first run begins, as
    another consumer left off. A restarted run goes on from its own checkpoint.
    ``trigger`` defaults to a 10-second processing-time
    trigger; pass ``{"availableNow": True}`` for a bounded run.
    ``processor_class`` replaces the per-batch function (a subclass of
    ``WindowCountBatch``), e.g. to add side outputs."""
    use_utc(spark)
    processor = (processor_class or WindowCountBatch)(registry, paths, partitions, settings, query_name)
    if group_offsets is not None:
        group_offsets = _first_starts(spark, paths, group_offsets)
    stream = topic_stream(spark, source, max_files_per_trigger, group_offsets, processor.partitions)
    writer = stream.writeStream.foreachBatch(processor).option("checkpointLocation", paths.checkpoint).queryName(query_name)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    query = writer.start()
    query.processor = processor
    return query


def _first_starts(spark: SparkSession, paths: StreamPaths, group_offsets: DataFrame) -> DataFrame:
    """The offsets that the job's first run began at: stored then, and read by later runs."""
    path = f"{paths.state.rstrip('/')}/starts"
    if not state.exists(spark, f"{path}/_SUCCESS"):
        group_offsets.select("topic", "partition", "start").write.mode("overwrite").parquet(path)
    return spark.read.schema("topic string, partition int, start bigint").parquet(path)


def flush(spark: SparkSession, paths: StreamPaths, settings: PipelineSettings = PipelineSettings()) -> int | None:
    """At the end of input, emits every window whose first line is still pending.

    The lines stand apart from the micro-batches and leave the state as it is. If
    more input arrives later, the next batch goes on as if nothing had been flushed,
    and these lines no longer count. Returns the batch number that they carry.
    """
    use_utc(spark)
    last = state.last_committed(spark, paths.state)
    if last is None:
        return None
    _, windows_df = state.load(spark, paths.state, last)
    width = settings.window_s
    lines = windows_df.where((F.col("on_time") > 0) & ~F.col("emitted")).select(
        "postcode",
        F.timestamp_seconds("window_start_s").alias("window_start"),
        F.timestamp_seconds(F.col("window_start_s") + F.lit(width)).alias("window_end"),
        F.col("on_time").alias("count"),
    )
    n = flush_number(last)
    flushed = Observation("flushed")
    write_lines(lines.observe(flushed, F.count(F.lit(1)).alias("n")).withColumn("line", window_line()), batch_folder(paths.aggregated, n))
    emitted = _observed(flushed)
    run = spark.read.schema(SCHEMAS[BATCH_PROGRESS]).parquet(batch_folder(paths.progress, last)).select("run_id", "query_name").first()
    rows = [(*run, n, stage, _now(), took, emitted, None, None) for stage, took in (("window", 0), ("agg_sink", emitted))]
    _write_progress(spark, paths, n, rows)
    state.touch(spark, state.flush_marker(paths.state, last))
    return n


def flush_number(version: int) -> int:
    """The number of the flush after a micro-batch: negative, so that no batch has it."""
    return -(version + 1)


def is_complete(spark: SparkSession, paths: StreamPaths) -> Column:
    """Whether a row's ``batch_id`` is a committed batch, or a flush after the last of them."""
    last = state.last_committed(spark, paths.state)
    if last is None:
        return F.lit(False)
    complete = F.col("batch_id").between(0, last)
    if state.exists(spark, state.flush_marker(paths.state, last)):
        complete |= F.col("batch_id") == flush_number(last)
    return complete


def committed_lines(spark: SparkSession, root: str, paths: StreamPaths) -> DataFrame:
    return read_lines(spark, root).where(is_complete(spark, paths))


def final_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Final count per window: the largest count among its emitted lines."""
    schema = "postcode string, window_start string, window_end string, count bigint"
    parsed = committed_lines(spark, paths.aggregated, paths).select(F.from_json("line", schema).alias("r")).select("r.*")
    fmt = "yyyy-MM-dd'T'HH:mm:ss'Z'"
    return parsed.groupBy(
        "postcode", F.to_timestamp("window_start", fmt).alias("window_start"), F.to_timestamp("window_end", fmt).alias("window_end")
    ).agg(F.max("count").alias("count"))


def run_to_end(spark: SparkSession, source, registry, paths: StreamPaths, partitions, settings: PipelineSettings = PipelineSettings(), max_files_per_trigger: int | None = None, group_offsets: DataFrame | None = None) -> DataFrame:
    """Processes everything available, flushes open windows, returns final counts."""
    query = start_stream(spark, source, registry, paths, partitions, settings, {"availableNow": True}, max_files_per_trigger, group_offsets=group_offsets)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    flush(spark, paths, settings)
    return final_counts(spark, paths)


def stream_paths(root: str) -> StreamPaths:
    root = root.rstrip("/")
    return StreamPaths(
        raw=f"{root}/raw",
        aggregated=f"{root}/aggregated",
        dead_letter=f"{root}/dlq",
        quarantine=f"{root}/quarantine",
        state=f"{root}/state",
        checkpoint=f"{root}/checkpoint",
        progress=table_location(root, BATCH_PROGRESS),
    )


def topic_partitions(messages: DataFrame) -> list[tuple[str, int]]:
    """The topic partitions of a captured topic (one row per partition)."""
    return [(r["topic"], int(r["partition"])) for r in messages.select("topic", "partition").distinct().collect()]


def pageview_window_stream(spark: SparkSession, base: str, window_minutes: int = 1, out: str | None = None, topic_path: str | None = None) -> DataFrame:
    """Runs the streaming job over the captured app topic until it is drained,
    and returns the final count per postcode and window."""
    settings = PipelineSettings(window_minutes=window_minutes)
    source = topic_path or table_location(base, "pageview_messages")
    paths = stream_paths(out or scratch_path(spark, "pageview-stream"))
    partitions = topic_partitions(app_messages(spark, base))
    return run_to_end(spark, source, lambda: writer_schemas(spark, base), paths, partitions, settings)


def batch_reports(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The per-batch counts of committed batches: decoded, quarantined,
    rejected and too-late records."""
    schema = "batch_id bigint, quarantined bigint, decoded bigint, rejected bigint, too_late bigint"
    if state.last_committed(spark, paths.state) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_reports(paths)).where(is_complete(spark, paths))


def stream_batch_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Runs the streaming job over the captured app topic and returns what
    each micro-batch decoded, quarantined, rejected and found too late."""
    root = out or scratch_path(spark, "pageview-stream")
    pageview_window_stream(spark, base, out=root).count()
    return batch_reports(spark, stream_paths(root))


def job_progress_log(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Runs the streaming job over the captured app topic and adds up its own progress
    table: the rows in and out of each stage, every batch once."""
    paths = stream_paths(out or scratch_path(spark, "pageview-stream"))
    topic = table_location(base, "pageview_messages")
    run_to_end(spark, topic, lambda: writer_schemas(spark, base), paths, topic_partitions(app_messages(spark, base)))
    progress = spark.read.schema(SCHEMAS[BATCH_PROGRESS]).parquet(paths.progress).where(is_complete(spark, paths))
    return progress.groupBy("stage").agg(F.sum("input_rows").alias("input_rows"), F.sum("output_rows").alias("output_rows"))


def committed_offsets(commits: DataFrame, group: str) -> DataFrame:
    """Where a consumer group's next message is, per ``topic`` and ``partition``.

    The latest commit counts, even if an earlier one was further on.
    """
    latest = F.max(F.struct("committed_at", "next_offset"))["next_offset"].alias("start")
    return commits.where(F.col("group_id") == group).groupBy("topic", "partition").agg(latest)


def group_takeover_stream(spark: SparkSession, base: str, group: str = "pv-minute-counter-old", partitions: int = 6, out: str | None = None) -> DataFrame:
    """Runs the job over the captured app topic from where a stopped consumer group left off.

    Every topic has ``partitions`` partitions; one that the group never committed is read
    from its earliest message.
    """
    topics = [row["topic"] for row in app_messages(spark, base).select("topic").distinct().collect()]
    return run_to_end(
        spark,
        table_location(base, "pageview_messages"),
        lambda: writer_schemas(spark, base),
        stream_paths(out or scratch_path(spark, "takeover")),
        [(topic, p) for topic in topics for p in range(partitions)],
        group_offsets=committed_offsets(offset_commits(spark, base), group),
    )
