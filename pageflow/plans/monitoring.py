"""Operational queries over the progress history, offset samples and scraped
metrics: throughput, consumer lag and its alerts, commit health, restarts,
metric summaries, counter increases, and service-level objectives.

Rows reported twice are collapsed first. Order-dependent steps (previous
sample, runs of breaching samples) use the distributed ordered scans, so a
series holding most of the samples still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.functions.windows import seconds_between, truncate_seconds
from pageflow.operators.scan import prefix_scan, previous_in_order
from pageflow.sources.tables import batch_progress, metric_samples, offset_samples

PROGRESS_KEY = ["run_id", "batch_id", "stage"]
OFFSET_KEY = ["group_id", "topic", "partition", "sampled_at"]
METRIC_KEY = ["series", "instance", "sampled_at"]
WINDOW_GROUP = "pv-window-counter"


def _progress(spark: SparkSession, base: str) -> DataFrame:
    return batch_progress(spark, base).dropDuplicates(PROGRESS_KEY)


def _offsets(spark: SparkSession, base: str) -> DataFrame:
    return offset_samples(spark, base).dropDuplicates(OFFSET_KEY)


def _metrics(spark: SparkSession, base: str) -> DataFrame:
    return metric_samples(spark, base).dropDuplicates(METRIC_KEY)


def _usable(col: str = "value"):
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


# ---------------------------------------------------------------------------
# Throughput and commits
# ---------------------------------------------------------------------------


def stage_throughput(spark: SparkSession, base: str) -> DataFrame:
    """Rows in and out per second for each stage, per minute of trigger time."""
    p = _progress(spark, base)
    return p.groupBy("query_name", "stage", truncate_seconds(F.col("batch_ts"), 60).alias("minute")).agg(
        (F.sum("input_rows") / F.lit(60.0)).alias("in_rate"), (F.sum("output_rows") / F.lit(60.0)).alias("out_rate")
    )


def commit_band(ms) -> F.Column:
    return F.when(ms.isNull(), F.lit(None).cast("string")).when(ms < 30000, "ok").when(ms < 60000, "warn").otherwise("critical")


def commit_health(spark: SparkSession, base: str) -> DataFrame:
    """Per run: the latest commit's duration and band, uptime and commit count."""
    p = _progress(spark, base)
    is_commit = (F.col("stage") == "commit") & F.col("duration_ms").isNotNull()
    order = F.struct("batch_ts", "batch_id")
    runs = p.groupBy("run_id").agg(
        F.first("query_name").alias("query_name"),
        F.max_by(F.when(is_commit, F.col("duration_ms")), F.when(is_commit, order)).alias("last_commit_ms"),
        ((F.unix_micros(F.max("batch_ts")) - F.unix_micros(F.min("batch_ts"))) / 1000).cast("long").alias("uptime_ms"),
        F.count_if(is_commit).alias("commits"),
    )
    return runs.select("run_id", "query_name", "last_commit_ms", commit_band(F.col("last_commit_ms")).alias("band"), "uptime_ms", "commits")


def checkpoint_success_slo(spark: SparkSession, base: str, limit_ms: int = 60000) -> DataFrame:
    """Share of commit attempts per hour that finish within ``limit_ms``.

    A batch with a window row but no commit row failed, and counts as an
    attempt that was not good.
    """
    p = _progress(spark, base)
    per_batch = p.groupBy("run_id", "batch_id").agg(
        F.first("query_name").alias("query_name"),
        F.max(F.when(F.col("stage") == "commit", F.col("batch_ts"))).alias("commit_ts"),
        F.max(F.when(F.col("stage") == "commit", F.col("duration_ms"))).alias("commit_ms"),
        F.count_if(F.col("stage") == "commit").alias("n_commit"),
        F.max(F.when(F.col("stage") == "window", F.col("batch_ts"))).alias("window_ts"),
        F.count_if(F.col("stage") == "window").alias("n_window"),
    )
    attempts = per_batch.where((F.col("n_commit") > 0) | (F.col("n_window") > 0)).select(
        "query_name",
        F.when(F.col("n_commit") > 0, F.col("commit_ts")).otherwise(F.col("window_ts")).alias("ts"),
        F.coalesce((F.col("n_commit") > 0) & (F.col("commit_ms") <= F.lit(limit_ms)), F.lit(False)).alias("good"),
    )
    agg = attempts.groupBy("query_name", truncate_seconds(F.col("ts"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("good").alias("good")
    )
    return agg.withColumn("share", F.col("good") / F.col("attempts")).withColumn("met", F.col("share") == F.lit(1.0))


def job_restart_log(spark: SparkSession, base: str) -> DataFrame:
    """Each restart of a streaming query: the previous run, the silence
    between them, the batch repeated and whether it had been committed."""
    p = _progress(spark, base)
    runs = p.groupBy("run_id").agg(
        F.first("query_name").alias("query_name"),
        F.min("batch_ts").alias("first_ts"),
        F.max("batch_ts").alias("last_ts"),
        F.min("batch_id").alias("min_batch"),
        F.max("batch_id").alias("max_batch"),
    )
    commits = p.where(F.col("stage") == "commit").select("run_id", F.col("batch_id").alias("max_batch"), F.lit(True).alias("committed")).distinct()
    runs = runs.join(commits, ["run_id", "max_batch"], "left").withColumn("last_committed", F.coalesce("committed", F.lit(False)))
    prev = previous_in_order(runs, ["first_ts", "run_id"], ["run_id", "last_ts", "last_committed"], group_cols=["query_name"])
    later = prev.where(F.col("prev_run_id").isNotNull())
    reported = p.select(F.col("run_id").alias("prev_run_id"), F.col("batch_id").alias("min_batch"), F.lit(True).alias("seen")).distinct()
    joined = later.join(reported, ["prev_run_id", "min_batch"], "left")
    return joined.select(
        "run_id",
        "query_name",
        "prev_run_id",
        seconds_between(F.col("first_ts"), F.col("prev_last_ts")).alias("gap_s"),
        F.when(F.col("seen"), F.col("min_batch")).cast("long").alias("repeated_batch"),
        (~F.col("prev_last_committed")).alias("uncommitted"),
    )


# ---------------------------------------------------------------------------
# Consumer lag
# ---------------------------------------------------------------------------


def partition_lag(spark: SparkSession, base: str) -> DataFrame:
    o = _offsets(spark, base)
    return o.withColumn("lag", F.col("log_end_offset") - F.col("committed_offset"))


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """Largest unread count over partitions per group, topic and sample time."""
    lag = partition_lag(spark, base).where(F.col("lag").isNotNull())
    return lag.groupBy("group_id", "topic", "sampled_at").agg(F.max("lag").alias("max_lag"))


def breach_runs(samples: DataFrame, series: list[str], value: str, threshold: float, time_col: str = "sampled_at") -> DataFrame:
    """Maximal runs of consecutive samples with ``value > threshold`` per series.

    A run is numbered by the count of non-breaching samples up to it, so its
    end is the non-breaching sample that raises the count next. Returns
    ``series..., started_at, last_at, peak, resolved_at``.
    """
    flagged = samples.withColumn("breach", F.coalesce(F.col(value) > F.lit(threshold), F.lit(False)))
    counted = prefix_scan(
        flagged.withColumn("_calm", F.when(F.col("breach"), 0).otherwise(1)),
        [time_col],
        {"run": ("sum", "_calm")},
        group_cols=series,
        inclusive=True,
    )
    runs = counted.where("breach").groupBy(*series, "run").agg(
        F.min(time_col).alias("started_at"), F.max(time_col).alias("last_at"), F.max(value).alias("peak")
    )
    ends = counted.where(~F.col("breach")).select(*series, (F.col("run") - 1).alias("run"), F.col(time_col).alias("resolved_at"))
    return runs.join(ends, [*series, "run"], "left").drop("run")


def consumer_lag_alert(spark: SparkSession, base: str, threshold: int = 10, hold_s: int = 10) -> DataFrame:
    """Firing periods of the lag rule: above ``threshold`` for ``hold_s``."""
    lag = partition_lag(spark, base)
    runs = breach_runs(lag, ["group_id", "topic", "partition"], "lag", threshold)
    held = runs.where(F.col("last_at") >= F.col("started_at") + F.make_dt_interval(secs=F.lit(hold_s)))
    return held.select(
        "group_id",
        "topic",
        "partition",
        "started_at",
        (F.col("started_at") + F.make_dt_interval(secs=F.lit(hold_s))).alias("fired_at"),
        "resolved_at",
        F.col("peak").cast("long").alias("peak_lag"),
    )


def lag_recovery_time(spark: SparkSession, base: str, threshold: int = 10, objective_s: float = 60.0) -> DataFrame:
    """How long each lag episode of a group lasts until lag is back at the threshold."""
    lag = consumer_lag(spark, base)
    runs = breach_runs(lag, ["group_id", "topic"], "max_lag", threshold)
    recovery = seconds_between(F.col("resolved_at"), F.col("started_at"))
    return runs.select("group_id", "topic", "started_at", recovery.alias("recovery_s"), (recovery <= F.lit(objective_s)).alias("within_target"))


# ---------------------------------------------------------------------------
# Metrics
# ---------------------------------------------------------------------------


def metric_summary(spark: SparkSession, base: str, now: str | None = None, span_minutes: int = 30) -> DataFrame:
    """Last usable value, mean, max and min per series over the trailing span."""
    m = _metrics(spark, base)
    end = F.to_timestamp(F.lit(now)) if now else None
    if end is None:
        latest = m.agg(F.unix_micros(F.max("sampled_at")).alias("t")).first()["t"]
        if latest is None:
            return spark.createDataFrame([], "series string, instance string, last double, mean double, max double, min double")
        end = F.timestamp_micros(F.lit(int(latest)))
    start = end - F.expr(f"INTERVAL {span_minutes} MINUTES")
    window = m.where((F.col("sampled_at") > start) & (F.col("sampled_at") <= end))
    ok = _usable()
    return window.groupBy("series", "instance").agg(
        F.max_by(F.when(ok, F.col("value")), F.when(ok, F.col("sampled_at"))).alias("last"),
        F.avg(F.when(ok, F.col("value"))).alias("mean"),
        F.max(F.when(ok, F.col("value"))).alias("max"),
        F.min(F.when(ok, F.col("value"))).alias("min"),
    )


def counter_increase_with_resets(spark: SparkSession, base: str, series: str = "dlq_routed_total", window_minutes: int = 5, alert_above: float = 10.0) -> DataFrame:
    """Increase of a counter per window, treating a drop as a restart from zero."""
    m = _metrics(spark, base).where((F.col("series") == series) & _usable())
    prev = previous_in_order(m, ["sampled_at"], ["value"], group_cols=["instance"])
    step = F.when(F.col("value") >= F.col("prev_value"), F.col("value") - F.col("prev_value")).otherwise(F.col("value"))
    steps = prev.where(F.col("prev_value").isNotNull()).withColumn("step", step)
    agg = steps.groupBy("instance", truncate_seconds(F.col("sampled_at"), 60 * window_minutes).alias("window_start")).agg(
        F.sum("step").alias("increase")
    )
    return agg.withColumn("alert", F.col("increase") > F.lit(alert_above))


def backpressure_scaling_signal(spark: SparkSession, base: str, lag_threshold: int = 10, group: str = WINDOW_GROUP) -> DataFrame:
    """Minutes where records pile up: rates, the group's lag, and a scale-out
    flag when lag stayed above the threshold for three consecutive minutes."""
    m = _metrics(spark, base).where(F.col("series").isin("job_records_in_rate", "job_records_out_rate") & _usable())
    rates = m.groupBy(truncate_seconds(F.col("sampled_at"), 60).alias("minute")).agg(
        F.avg(F.when(F.col("series") == "job_records_in_rate", F.col("value"))).alias("in_rate"),
        F.avg(F.when(F.col("series") == "job_records_out_rate", F.col("value"))).alias("out_rate"),
    )
    lag = consumer_lag(spark, base).where(F.col("group_id") == group)
    lags = lag.groupBy(truncate_seconds(F.col("sampled_at"), 60).alias("minute")).agg(F.max("max_lag").alias("max_lag"))
    per_minute = rates.join(lags, "minute", "full")
    high = lags.where(F.col("max_lag") > lag_threshold).select("minute")
    back1 = high.select((F.col("minute") + F.expr("INTERVAL 1 MINUTE")).alias("minute"), F.lit(True).alias("h1"))
    back2 = high.select((F.col("minute") + F.expr("INTERVAL 2 MINUTES")).alias("minute"), F.lit(True).alias("h2"))
    out = per_minute.join(back1, "minute", "left").join(back2, "minute", "left")
    scale = F.coalesce(F.col("max_lag") > lag_threshold, F.lit(False)) & F.coalesce("h1", F.lit(False)) & F.coalesce("h2", F.lit(False))
    return out.select("minute", "in_rate", "out_rate", "max_lag", scale.alias("scale_out"))
