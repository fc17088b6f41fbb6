"""The streaming job against a row-by-row replay of its rules, and a
stopped-and-restarted run against an uninterrupted one."""

import os
import subprocess
import sys
import time
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pageflow.config import PipelineSettings
from pageflow.functions.validation import reject_reason
from pageflow.session import scratch_path
from pageflow.sinks.files import read_lines
from pageflow.sources.avro import decode_records
from pageflow.sources.tables import BATCH_PROGRESS, SCHEMAS, WRITER_SCHEMAS, app_messages, table_location, writer_schemas
from pageflow.streaming import job, state

SETTINGS = PipelineSettings()


def _brute_force(spark, base):
    d = decode_records(app_messages(spark, base), writer_schemas(spark, base)).where("error IS NULL")
    d = d.withColumn("reason", reject_reason(SETTINGS))
    rows = sorted(
        (r["broker_time"], r["topic"], r["partition"], r["offset"], r["postcode"], r["timestamp"])
        for r in d.where("reason IS NULL").collect()
    )
    parts = {(r["topic"], r["partition"]) for r in app_messages(spark, base).select("topic", "partition").distinct().collect()}
    marks = {}
    counts = defaultdict(int)
    too_late = 0
    for _, topic, partition, _, postcode, t in rows:
        m = min(marks[p] for p in parts) if all(p in marks for p in parts) else None
        end = t - t % 60 + 60
        if m is not None and m >= end + 35:
            too_late += 1
        else:
            counts[(postcode, t - t % 60)] += 1
        marks[(topic, partition)] = max(marks.get((topic, partition), t), t)
    return dict(counts), too_late


def test_stream_counts_match_row_by_row_rules(spark, sf001):
    out = scratch_path(spark, "stream-test")
    got = job.pageview_window_stream(spark, sf001, out=out)
    got = {(r["postcode"], int(r["window_start"].timestamp())): r["count"] for r in got.collect()}
    expected, too_late = _brute_force(spark, sf001)
    assert got == expected
    paths = job.stream_paths(out)
    late_lines = read_lines(spark, paths.dead_letter).where(F.col("line").startswith("[LATE] ")).count()
    assert late_lines == too_late


def _stage(spark, base, segments):
    # Stage the captured topic as several files in arrival order, so the
    # file stream takes one per micro-batch.
    root = scratch_path(spark, "staged")
    msgs = app_messages(spark, base)
    b = msgs.agg(F.unix_micros(F.min("timestamp")).alias("lo"), F.unix_micros(F.max("timestamp")).alias("hi")).first()
    step = (b["hi"] - b["lo"]) // segments + 1
    for i in range(segments):
        seg = msgs.where((F.unix_micros("timestamp") >= b["lo"] + i * step) & (F.unix_micros("timestamp") < b["lo"] + (i + 1) * step))
        seg.coalesce(1).write.parquet(f"{root}/tmp{i}")
        src = [r["path"] for r in spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(f"{root}/tmp{i}").select("path").collect()][0]
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        sp = jvm.org.apache.hadoop.fs.Path(src)
        fs = sp.getFileSystem(conf)
        jvm.org.apache.hadoop.fs.FileUtil.copy(fs, sp, fs, jvm.org.apache.hadoop.fs.Path(f"{root}/feed/part-{i:03d}.parquet"), False, conf)
        time.sleep(0.05)
    return f"{root}/feed"


def _outputs(spark, paths):
    def lines(p):
        return sorted(r["line"] for r in job.committed_lines(spark, p, paths).collect())

    q = spark.read.parquet(paths.quarantine)
    q = q.where(job.is_complete(spark, paths))
    return lines(paths.raw), lines(paths.aggregated), lines(paths.dead_letter), sorted(q.select("offset").rdd.map(lambda r: r[0]).collect())


def test_restart_neither_loses_nor_repeats_output(spark, sf001):
    feed = _stage(spark, sf001, 4)
    registry = lambda: writer_schemas(spark, sf001)
    parts = job.topic_partitions(app_messages(spark, sf001))

    whole = job.stream_paths(scratch_path(spark, "whole"))
    expected = job.run_to_end(spark, feed, registry, whole, parts, max_files_per_trigger=1)

    broken = job.stream_paths(scratch_path(spark, "broken"))
    q = job.start_stream(spark, feed, registry, broken, parts, trigger={"processingTime": "0 seconds"}, max_files_per_trigger=1)
    deadline = time.time() + 300
    while len(state.committed_versions(spark, broken.state)) < 2 and time.time() < deadline:
        time.sleep(0.1)
    q.stop()
    got = job.run_to_end(spark, feed, registry, broken, parts, max_files_per_trigger=1)

    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert _outputs(spark, broken) == _outputs(spark, whole)


def test_batch_reports_add_up(spark, sf001):
    from pageflow.plans import messages

    out = scratch_path(spark, "report-test")
    reports = job.stream_batch_report(spark, sf001, out=out).collect()
    paths = job.stream_paths(out)
    assert sum(r["decoded"] for r in reports) == messages.decode_avro_messages(spark, sf001).count()
    assert sum(r["quarantined"] for r in reports) == app_messages(spark, sf001).count() - messages.decode_avro_messages(spark, sf001).count()
    dead = job.committed_lines(spark, paths.dead_letter, paths)
    assert sum(r["too_late"] for r in reports) == dead.where(F.col("line").startswith("[LATE] ")).count()
    assert sum(r["rejected"] for r in reports) == dead.where(~F.col("line").startswith("[LATE] ")).count()


class _FailsOnceInBatchOne(job.WindowCountBatch):
    # Simulates a crash in batch 1 after its quarantine and raw outputs were
    # written but before its dead letters, aggregates and state.
    failed = False

    def _emit(self, spark, routed, classified, windows_df, marks, batch_marks, parts, n, s):
        if n == 1 and not _FailsOnceInBatchOne.failed:
            _FailsOnceInBatchOne.failed = True
            raise RuntimeError("simulated crash between sink writes")
        return super()._emit(spark, routed, classified, windows_df, marks, batch_marks, parts, n, s)


def test_crash_between_sink_writes_then_restart(spark, sf001):
    feed = _stage(spark, sf001, 3)
    registry = lambda: writer_schemas(spark, sf001)
    parts = job.topic_partitions(app_messages(spark, sf001))

    whole = job.stream_paths(scratch_path(spark, "whole-crash"))
    expected = job.run_to_end(spark, feed, registry, whole, parts, max_files_per_trigger=1)

    crashed = job.stream_paths(scratch_path(spark, "crashed"))
    q = job.start_stream(spark, feed, registry, crashed, parts, trigger={"availableNow": True}, max_files_per_trigger=1, processor_class=_FailsOnceInBatchOne)
    try:
        q.awaitTermination()
    except Exception:
        pass
    assert _FailsOnceInBatchOne.failed
    assert 1 not in state.committed_versions(spark, crashed.state)
    got = job.run_to_end(spark, feed, registry, crashed, parts, max_files_per_trigger=1)

    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert _outputs(spark, crashed) == _outputs(spark, whole)


def test_runs_with_a_pause_equal_one_run(spark, sf001):
    """Run, run again without new data, add data, run: no window may get lost."""
    msgs, registry = app_messages(spark, sf001), lambda: writer_schemas(spark, sf001)
    feed, out = scratch_path(spark, "paused-feed"), scratch_path(spark, "paused-run")
    paths, parts = job.stream_paths(out), job.topic_partitions(msgs)
    middle = msgs.agg(F.percentile_approx(F.unix_micros("timestamp"), 0.5)).first()[0]
    early = F.unix_micros("timestamp") < middle
    msgs.where(early).write.parquet(feed)
    job.run_to_end(spark, feed, registry, paths, parts)
    job.run_to_end(spark, feed, registry, paths, parts)
    msgs.where(~early).write.mode("append").parquet(feed)
    paused = job.run_to_end(spark, feed, registry, paths, parts)
    whole = job.pageview_window_stream(spark, sf001)
    assert sorted(map(tuple, paused.collect())) == sorted(map(tuple, whole.collect()))


def test_schema_registered_during_a_run_is_used_at_once(spark, sf001):
    msgs, schemas = app_messages(spark, sf001), writer_schemas(spark, sf001)
    known = schemas.where("subject = 'app-pageviews-value'").agg(F.max("schema_id")).first()[0]
    feed, paths = scratch_path(spark, "new-schema-feed"), job.stream_paths(scratch_path(spark, "new-schema"))
    newest = F.substring("value", 2, 4) == F.unhex(F.lpad(F.hex(F.lit(known)), 8, "0"))
    registry = {"now": schemas.where(F.col("schema_id") != known)}
    query = job.start_stream(spark, feed_of(msgs.where(~newest), feed), lambda: registry["now"], paths, job.topic_partitions(msgs), trigger={"processingTime": "0 seconds"})
    query.processAllAvailable()
    registry["now"] = schemas
    feed_of(msgs.where(newest), feed)
    query.processAllAvailable()
    query.stop()
    reports = job.batch_reports(spark, paths).orderBy("batch_id").collect()
    decodable = decode_records(msgs, schemas).where("error is null")
    assert decodable.where(newest).count() > 0
    assert sum(r["decoded"] for r in reports) == decodable.count()


def feed_of(messages, folder):
    messages.write.mode("append").parquet(folder)
    return folder


def test_progress_table_feeds_the_operational_queries(spark, sf001):
    from pageflow.plans import monitoring

    out = scratch_path(spark, "progress-test")
    job.pageview_window_stream(spark, sf001, out=out)
    total = app_messages(spark, sf001).count()
    rates = {r["stage"]: r["n"] for r in monitoring.stage_throughput(spark, out).groupBy("stage").agg((F.sum("in_rate") * 60).alias("n")).collect()}
    assert round(rates["source"]) == total
    assert set(rates) == {"source", "decode", "validate", "window", "raw_sink", "agg_sink", "dlq_sink", "commit"}
    run = monitoring.commit_health(spark, out).first()
    assert (run["commits"], run["band"]) == (1, "ok")


def test_command_starts_in_a_new_process_and_goes_on(spark, sf001, tmp_path):
    """First run: half of the topic, from a group's offsets. Second run: the rest, though the group has moved on."""
    table, out = {name: f"{tmp_path}/{name}" for name in ("feed", "commits")}, f"{tmp_path}/out"
    msgs = app_messages(spark, sf001)
    topics = sorted({topic for topic, _ in job.topic_partitions(msgs)})
    middle = msgs.agg(F.percentile_approx(F.unix_micros("timestamp"), 0.5)).first()[0]
    early = F.unix_micros("timestamp") < middle
    # Made-up commits: the later one is lower, and it is the one that counts.
    starts = msgs.where("partition < 3").groupBy("topic", "partition").agg(F.min("offset").alias("least"))
    commits = starts.selectExpr("'old' as group_id", "topic", "partition", "explode(array(struct(timestamp'2024-05-06' as committed_at, least + 9 as next_offset), struct(timestamp'2024-05-07' as committed_at, least + 5 as next_offset))) as c")
    commits.select("group_id", "topic", "partition", "c.*").write.parquet(table["commits"])
    repository = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    command = [sys.executable, f"{repository}/count_pageviews.py", "--topic", ",".join(topics), "--partitions", "6", "--captured", table["feed"], "--drain"]
    command += ["--schemas", table_location(sf001, WRITER_SCHEMAS), "--output", out, "--raw", f"{tmp_path}/elsewhere", "--clock", "2024-05-08T00:00:00Z"]
    command += ["--group", "old", "--group-offsets", table["commits"]]
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"} | {"PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=4 pyspark-shell"}
    for part in (early, ~early):
        msgs.where(part).write.mode("append").parquet(table["feed"])
        subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=600)
        spark.createDataFrame([("old", topics[0], 0, 10**9)], "group_id string, topic string, partition int, next_offset bigint").withColumn(
            "committed_at", F.current_timestamp()
        ).write.mode("append").parquet(table["commits"])

    rest = msgs.join(starts, ["topic", "partition"], "left").where("least is null or offset >= least + 5").select(msgs.columns)
    rest.write.parquet(f"{tmp_path}/rest")
    partitions = [(topic, p) for topic in topics for p in range(6)]
    expected = job.run_to_end(spark, f"{tmp_path}/rest", lambda: writer_schemas(spark, sf001), job.stream_paths(f"{tmp_path}/whole"), partitions)
    got = job.final_counts(spark, job.stream_paths(out))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert read_lines(spark, f"{tmp_path}/elsewhere").count() == decode_records(rest, writer_schemas(spark, sf001)).where("error is null").count()


class _StopsAfterCommit(job.WindowCountBatch):
    # Simulates a crash after the batch's commit marker, before Spark records the batch.
    def __call__(self, batch, batch_id):
        super().__call__(batch, batch_id)
        raise RuntimeError("simulated crash after the commit")


def test_batch_counts_once_after_a_crash_behind_its_commit(spark, sf001):
    feed, registry = _stage(spark, sf001, 4), lambda: writer_schemas(spark, sf001)
    parts = job.topic_partitions(app_messages(spark, sf001))

    def totals(paths):
        rows = spark.read.schema(SCHEMAS[BATCH_PROGRESS]).parquet(paths.progress).where(job.is_complete(spark, paths))
        return sorted(map(tuple, rows.groupBy("stage").agg(F.sum("input_rows"), F.sum("output_rows")).collect()))

    paths = job.stream_paths(scratch_path(spark, "after-commit"))
    query = job.start_stream(spark, feed, registry, paths, parts, trigger={"availableNow": True}, max_files_per_trigger=1, processor_class=_StopsAfterCommit)
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()
    got = job.run_to_end(spark, feed, registry, paths, parts, max_files_per_trigger=1)
    assert len(state.committed_versions(spark, paths.state)) <= 3  # older ones are gone
    out = scratch_path(spark, "one-batch")
    logged = job.job_progress_log(spark, sf001, out)
    assert totals(paths) == sorted(map(tuple, logged.collect()))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, job.final_counts(spark, job.stream_paths(out)).collect()))
    by_stage = {row["stage"]: row["output_rows"] for row in logged.collect()}
    assert by_stage["agg_sink"] == job.committed_lines(spark, job.stream_paths(out).aggregated, job.stream_paths(out)).count() == by_stage["window"]
