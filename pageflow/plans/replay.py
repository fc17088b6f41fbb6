"""Bounded replay of the web feed through the streaming topology.

Validate, classify lateness by arrival order, count per postcode and
window, and flush whatever is open at the end of input. The functions here
return DataFrames; the sinks module writes them. Each public function of the
form ``name(spark, base)`` reads the capture folder ``base``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageflow.config import (
    CLASS_LATE_ACCEPTED,
    CLASS_ON_TIME,
    CLASS_TOO_LATE,
    EVENT_ARRIVAL_ORDER,
    REASON_TOO_LATE,
    PipelineSettings,
)
from pageflow.functions.render import EVENT_FIELDS, event_line, late_line, window_line
from pageflow.functions.validation import is_valid, route
from pageflow.functions.windows import seconds_between, truncate_seconds, with_window
from pageflow.operators.dedup import distinct_messages
from pageflow.operators.emissions import expand_corrections
from pageflow.operators.lateness import arrival_position, attach, classify_from_mark, first_reaching, lateness_class, lateness_thresholds
from pageflow.operators.scan import prefix_scan, rank_in_order
from pageflow.session import saved, scratch_path
from pageflow.sinks.files import STORED, write_lines
from pageflow.sources.tables import web_events

DEFAULT = PipelineSettings()
ORDER = list(EVENT_ARRIVAL_ORDER)


# ---------------------------------------------------------------------------
# Building blocks
# ---------------------------------------------------------------------------


def routed_messages(spark: SparkSession, base: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Distinct messages of the web feed with their reject reason (null if valid)."""
    return routed_of(web_events(spark, base), settings)


def routed_of(events: DataFrame, settings: PipelineSettings = DEFAULT, valid_only: bool = False) -> DataFrame:
    """Distinct messages with their reason. With ``valid_only`` the rows are
    filtered before deduplication: validity is a function of the row and
    copies are equal, so the result is the same, the filter reaches the scan
    and only valid rows are shuffled."""
    if valid_only:
        events = events.where(is_valid(settings))
    return route(distinct_messages(events), settings)


def _valid_arrivals(events: DataFrame, settings: PipelineSettings) -> DataFrame:
    """Place in arrival order (``pos``) and event time of the valid rows, copies included."""
    return events.select(*ORDER, "postcode", "timestamp").where(is_valid(settings)).select(arrival_position(*ORDER).alias("pos"), "timestamp")


def _windowed(df: DataFrame, settings: PipelineSettings) -> DataFrame:
    """Window columns, arrival position and window-end minute for valid rows
    (null for rejected rows)."""
    ok = F.col("reason").isNull()
    return (
        with_window(df, settings.window_s, when=ok)
        .withColumn("pos", arrival_position(*ORDER))
        .withColumn("end_minute", F.when(ok, (F.col("window_end_s") / F.lit(60)).cast("long")))
    )


def classified_messages(spark: SparkSession, base: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    return classified_of(web_events(spark, base), settings)


def classified_of(events: DataFrame, settings: PipelineSettings = DEFAULT, valid_only: bool = False) -> DataFrame:
    """Distinct messages with reject ``reason``; valid rows also carry window
    columns, arrival ``pos`` and lateness ``class`` (null when rejected).

    The thresholds table is built from the undeduplicated valid rows: copies
    share position and event time, so they cannot change a first arrival, and
    that aggregation never waits for the deduplicating shuffle.
    """
    table, size = lateness_thresholds(_valid_arrivals(events, settings), "pos", settings)
    rows = _windowed(routed_of(events, settings, valid_only), settings)
    joined = attach(rows, table, size)
    return joined.withColumn(
        "class",
        F.when(F.col("reason").isNull(), lateness_class(F.col("pos"), F.col("first_close"), F.col("first_expire"))),
    )


def classified_valid(spark: SparkSession, base: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Distinct valid messages with window columns, ``pos`` and ``class``."""
    return classified_of(web_events(spark, base), settings, valid_only=True)


def with_high_water(valid: DataFrame, arrivals: DataFrame | None = None) -> DataFrame:
    """Adds ``high_water_s``: the largest valid event time strictly earlier in
    arrival order.

    Rows are scanned in order within their second of arrival only. What came in
    earlier seconds is a maximum per second and then per day, taken from
    ``arrivals``: the same rows, where copies do no harm (default ``valid``).
    """
    second = F.coalesce(F.unix_seconds(F.col("pos").getField("received_at")), F.lit(0))
    earlier = (Window.unboundedPreceding, -1)
    seconds = (
        (valid if arrivals is None else arrivals)
        .groupBy(second.alias("_second"))
        .agg(F.max("timestamp").alias("_max"))
        .withColumn("_day", F.floor(F.col("_second") / F.lit(86400)))
    )
    # One row per day: the only order that spans the whole input.
    days = seconds.groupBy("_day").agg(F.max("_max").alias("_max"))
    days = days.select("_day", F.max("_max").over(Window.orderBy("_day").rowsBetween(*earlier)).alias("_days_before"))
    before = (
        seconds.withColumn("_same_day", F.max("_max").over(Window.partitionBy("_day").orderBy("_second").rowsBetween(*earlier)))
        .join(days, "_day")
        .select("_second", F.greatest("_same_day", "_days_before").alias("_before"))
    )
    scanned = valid.withColumn("_second", second).withColumn(
        "_within", F.max("timestamp").over(Window.partitionBy("_second").orderBy("pos").rowsBetween(*earlier))
    )
    marked = scanned.join(before, "_second", "left").withColumn("high_water_s", F.greatest("_within", "_before"))
    return marked.drop("_second", "_within", "_before")


def valid_extremes(spark: SparkSession, base: str, settings: PipelineSettings = DEFAULT, until=None):
    """The largest valid event time, optionally among arrivals up to ``until``. Copies cannot change a
    maximum, so this reads the pruned, filtered scan with a partial
    aggregate and no deduplicating shuffle."""
    events = web_events(spark, base)
    if until is not None:
        events = events.where(F.col("received_at") <= until)
    return _valid_arrivals(events, settings).agg(F.max("timestamp").alias("max_t")).first()


def _counted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("class") != F.lit(CLASS_TOO_LATE))


# ---------------------------------------------------------------------------
# Queries
# ---------------------------------------------------------------------------


def pageview_window_replay(spark: SparkSession, base: str, out: str | None = None, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Runs the bounded topology: writes the raw, aggregate and dead-letter
    outputs as the streaming job does (windows still open at the end are
    emitted by the end of input), and returns the final count per postcode
    and window, read back from what was written."""
    root = out or scratch_path(spark, "replay")
    classified = classified_messages(spark, base, settings)
    write_replay_outputs(classified, root)
    return spark.read.schema("postcode string, window_start timestamp, window_end timestamp, count bigint").parquet(f"{root}/counts")


def write_replay_outputs(classified: DataFrame, root: str) -> None:
    """Writes ``raw``, ``dlq`` and ``aggregated`` line folders and the final
    ``counts`` table from one classification. It is stored by column, so the
    input is read and deduplicated once and each output reads what it needs.
    Only columns that an output shows are stored, and the windows are counted
    once for both outputs that hold them.
    The lines are compressed, as they would take most of the space."""
    kept = saved(classified.select(*EVENT_FIELDS, "reason", "class", "window_start", "window_end"))
    write_lines(kept.withColumn("line", event_line()), f"{root}/raw", compression=STORED)
    write_lines(_with_dead_line(kept), f"{root}/dlq", compression=STORED)
    parts = saved(_window_parts(kept))
    write_lines(_emissions_of(parts), f"{root}/aggregated", compression=STORED)
    counts = parts.select("postcode", "window_start", "window_end", (F.col("on_time") + F.col("late")).alias("count"))
    counts.write.mode("overwrite").parquet(f"{root}/counts")


def window_counts(classified: DataFrame) -> DataFrame:
    return (
        _counted(classified.where(F.col("reason").isNull()))
        .groupBy("postcode", "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _window_parts(classified: DataFrame) -> DataFrame:
    """On-time and late-accepted rows of each window that has any."""
    return _counted(classified).groupBy("postcode", "window_start", "window_end").agg(
        F.count_if(F.col("class") == CLASS_ON_TIME).alias("on_time"),
        F.count_if(F.col("class") == CLASS_LATE_ACCEPTED).alias("late"),
    )


def late_corrections_of(classified: DataFrame) -> DataFrame:
    """One correction per late-accepted row carrying the window's new total."""
    late = classified.where(F.col("class") == CLASS_LATE_ACCEPTED)
    ranked = rank_in_order(late, ["pos"], ["postcode", "window_start"], out="k")
    on_time = classified.where(F.col("class") == CLASS_ON_TIME).groupBy("postcode", "window_start").agg(F.count(F.lit(1)).alias("c"))
    return (
        ranked.join(on_time, ["postcode", "window_start"], "left")
        .withColumn("c", F.coalesce("c", F.lit(0)))
        .withColumn("count", (F.col("c") + F.col("k")).cast("long"))
        .withColumn("seq", (F.col("k") + F.when(F.col("c") > 0, 1).otherwise(0)).cast("int"))
    )


def late_corrections(spark: SparkSession, base: str) -> DataFrame:
    c = late_corrections_of(classified_valid(spark, base))
    return c.select("topic", "partition", "offset", "postcode", "window_start", "count")


def emission_log(classified: DataFrame) -> DataFrame:
    """Every line the aggregate output receives: the first emission of each
    window with on-time rows (its on-time count), then one correction per
    late-accepted row carrying the new total; all from one count per window."""
    return _emissions_of(_window_parts(classified))


def _emissions_of(parts: DataFrame) -> DataFrame:
    first = parts.where(F.col("on_time") > 0).select("postcode", "window_start", "window_end", F.col("on_time").alias("count"), F.lit(1).alias("seq"))
    corrections = expand_corrections(parts, ["postcode", "window_start"], "on_time", "late").select(
        "postcode", "window_start", "window_end", "count", (F.col("k") + F.when(F.col("on_time") > 0, 1).otherwise(0)).alias("seq")
    )
    log = first.unionByName(corrections)
    return log.withColumn("line", window_line())


def aggregate_sink(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every emission line, appended to the aggregate output and returned."""
    log = saved(
        emission_log(classified_valid(spark, base)).select(
            "postcode", "window_start", F.col("seq").cast("int").alias("seq"), F.col("count").cast("long").alias("count"), "line"
        )
    )
    write_lines(log, out or scratch_path(spark, "aggregated"), mode="append")
    return log


def final_counts_from_emissions(spark: SparkSession, base: str) -> DataFrame:
    """Largest emitted count per window; summing the log would over-count."""
    return aggregate_sink(spark, base).groupBy("postcode", "window_start").agg(F.max("count").alias("count"))


def on_time_emission(spark: SparkSession, base: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """First emission of each window with on-time rows, and whether the watermark
    emitted it. Otherwise the end of input did, as ``end_of_input_flush`` lists."""
    classified = classified_valid(spark, base, settings)
    final_mark = valid_extremes(spark, base, settings)["max_t"] or 0
    closed = F.lit(int(final_mark)) >= F.col("window_end_s") + F.lit(settings.close_after_s)
    return (
        classified.where(F.col("class") == CLASS_ON_TIME)
        .groupBy("postcode", "window_start")
        .agg(F.count(F.lit(1)).alias("count"), F.max(closed).alias("closed_by_watermark"))
    )


def end_of_input_flush(spark: SparkSession, base: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Windows with on-time rows that only the end of input emits."""
    classified = classified_valid(spark, base, settings)
    final_mark = valid_extremes(spark, base, settings)["max_t"]
    on_time = classified.where(F.col("class") == CLASS_ON_TIME)
    if final_mark is not None:
        on_time = on_time.where(F.lit(int(final_mark)) < F.col("window_end_s") + F.lit(settings.close_after_s))
    return on_time.groupBy("postcode", "window_start").agg(F.count(F.lit(1)).alias("count"))


def marked_valid(spark: SparkSession, base: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Distinct valid messages with the mark ``M`` each met (``high_water_s``,
    from one ordered scan) and the class it gives."""
    events = web_events(spark, base)
    valid = _windowed(routed_of(events, settings, valid_only=True), settings)
    cols = ["topic", "partition", "offset", "received_at", "pos", "user_id", "postcode", "webpage", "timestamp", "window_start", "window_end_s"]
    marked = with_high_water(valid.select(*cols), _valid_arrivals(events, settings))
    return marked.withColumn("class", classify_from_mark(F.col("high_water_s"), F.col("window_end_s"), settings)).withColumn(
        "high_water", F.timestamp_seconds("high_water_s")
    )


def lateness_classes(spark: SparkSession, base: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Every distinct valid message with the mark it met and its class."""
    return marked_valid(spark, base, settings).select("topic", "partition", "offset", "window_start", "high_water", "class")


def too_late_events(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Rows past their window's grace period, with the mark that made them
    late; they are written to a dead-letter folder tagged late.

    The threshold table finds them. Their marks then come from the first arrival of
    each event time in each second, so that no other row is sorted or shuffled."""
    events = web_events(spark, base)
    late = classified_of(events, valid_only=True).where(F.col("class") == CLASS_TOO_LATE)
    late = saved(late.select("topic", "partition", "offset", "pos", "user_id", "postcode", "webpage", "timestamp", "window_start", "class"))
    second = F.unix_seconds(F.col("pos").getField("received_at"))
    firsts = saved(_valid_arrivals(events, DEFAULT).groupBy(second.alias("second"), "timestamp").agg(F.min("pos").alias("pos")).drop("second"))
    # A late row may be a first arrival too; its own time is below the mark and changes nothing.
    marked = with_high_water(late.unionByName(firsts, allowMissingColumns=True), firsts).where(F.col("class") == CLASS_TOO_LATE)
    late = saved(marked.withColumn("high_water", F.timestamp_seconds("high_water_s")).drop("pos"))
    write_lines(late.withColumn("line", late_line(event_line())), out or scratch_path(spark, "late-dead-letters"))
    return late.select("topic", "partition", "offset", "postcode", "window_start", "high_water")


def open_window_state(spark: SparkSession, base: str, at: str = "2024-05-07T12:00:00Z", settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Windows still held in state after the arrivals up to ``at``."""
    at_col = F.to_timestamp(F.lit(at))
    classified = classified_valid(spark, base, settings).where(F.col("received_at") <= at_col)
    mark = valid_extremes(spark, base, settings, until=at_col)["max_t"]
    counted = _counted(classified)
    if mark is not None:
        counted = counted.where(F.lit(int(mark)) < F.col("window_end_s") + F.lit(settings.expire_after_s))
    return counted.groupBy("postcode", "window_start").agg(F.count(F.lit(1)).alias("count"))


def result_freshness(spark: SparkSession, base: str, settings: PipelineSettings = DEFAULT, objective_s: float = 120.0) -> DataFrame:
    """Delay from each window's close to its first emission by the watermark.

    From one marked pass: a window with on-time rows is emitted at the first
    valid arrival whose mark reaches its end plus the close delay, found
    with the same first-arrival table as the lateness classes."""
    marked = marked_valid(spark, base, settings).withColumn("end_minute", (F.col("window_end_s") / F.lit(60)).cast("long"))
    marked = saved(marked.select("postcode", "window_start", "window_end_s", "end_minute", "class", "high_water_s", "pos"))
    windows = (
        marked.where(F.col("class") == CLASS_ON_TIME)
        .select("postcode", "window_start", F.timestamp_seconds("window_end_s").alias("window_end"), "end_minute")
        .distinct()
    )
    reach, size = first_reaching(marked, "high_water_s", "pos", {"emit": settings.close_after_s}, end_minutes=windows.select("end_minute"))
    joined = attach(windows, reach, size).where(F.col("first_emit").isNotNull())
    delay = seconds_between(F.col("first_emit").getField("received_at"), F.col("window_end"))
    return joined.select("postcode", "window_start", delay.alias("delay_s"), (delay <= F.lit(objective_s)).alias("met"))


def _hour(ts: str):
    return truncate_seconds(F.col(ts), 3600)


def late_data_report(spark: SparkSession, base: str) -> DataFrame:
    """Per partition and hour of arrival: lateness classes and the largest delay."""
    c = classified_valid(spark, base)
    delay = seconds_between(F.col("received_at"), F.timestamp_seconds("timestamp"))
    return c.groupBy("topic", "partition", _hour("received_at").alias("hour")).agg(
        F.count_if(F.col("class") == CLASS_ON_TIME).alias("on_time"),
        F.count_if(F.col("class") == CLASS_LATE_ACCEPTED).alias("late_accepted"),
        F.count_if(F.col("class") == CLASS_TOO_LATE).alias("too_late"),
        F.max(delay).alias("max_delay_s"),
    )


def _outcomes(spark: SparkSession, base: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Every distinct message with its outcome: a reject reason, too_late or counted."""
    return outcomes_of(classified_messages(spark, base, settings))


def outcomes_of(classified: DataFrame) -> DataFrame:
    return classified.withColumn(
        "outcome",
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("class") == CLASS_TOO_LATE, F.lit(REASON_TOO_LATE))
        .otherwise(F.lit("counted")),
    )


def flow_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per hour of arrival, every message ends in exactly one output."""
    o = _outcomes(spark, base)
    agg = o.groupBy(_hour("received_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("ingested"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("outcome") == REASON_TOO_LATE).alias("too_late"),
        F.count_if(F.col("outcome") == "counted").alias("counted"),
    )
    return agg.withColumn("balanced", F.col("ingested") == F.col("rejected") + F.col("too_late") + F.col("counted"))


def reject_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """Dead-letter volume per hour of arrival and reason, late rows included."""
    o = _outcomes(spark, base).where(F.col("outcome") != "counted")
    return o.groupBy(_hour("received_at").alias("hour"), F.col("outcome").alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")
    )


def dead_letters(spark: SparkSession, base: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Rejected and too-late messages with their reason and dead-letter line."""
    return dead_letters_of(classified_messages(spark, base, settings))


def _with_dead_line(classified: DataFrame) -> DataFrame:
    """The rejected and too-late messages with their ``outcome`` and dead-letter ``line``."""
    line = event_line()
    dead = outcomes_of(classified).where(F.col("outcome") != "counted")
    return dead.withColumn("line", F.when(F.col("outcome") == REASON_TOO_LATE, late_line(line)).otherwise(line))


def dead_letters_of(classified: DataFrame) -> DataFrame:
    return _with_dead_line(classified).select(
        "topic",
        "partition",
        "offset",
        "received_at",
        "user_id",
        "postcode",
        "webpage",
        "timestamp",
        F.col("outcome").alias("reason"),
        "line",
    )


def dead_letter_sink(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Rejects and too-late rows, written to one dead-letter folder and returned."""
    dead = saved(dead_letters(spark, base).select("topic", "partition", "offset", "reason", "line"))
    write_lines(dead, out or scratch_path(spark, "dead-letters"))
    return dead


def dlq_ratio_slo(spark: SparkSession, base: str, objective: float = 0.001, span_minutes: int = 60) -> DataFrame:
    """Dead-letter ratio over the rolling hour ending at each minute of arrival.

    Rolling sums are differences of running sums over a dense minute spine:
    the running sums come from a distributed scan and the value an hour
    earlier from an equi-join on the shifted minute.
    """
    o = _outcomes(spark, base)
    minute = truncate_seconds(F.col("received_at"), 60)
    per_minute = o.groupBy(minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("n_in"), F.count_if(F.col("outcome") != "counted").alias("n_dead")
    ).checkpoint(eager=True)
    bounds = per_minute.agg(F.unix_seconds(F.min("minute")).alias("lo"), F.unix_seconds(F.max("minute")).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "minute timestamp, ingested bigint, dead bigint, ratio double, met boolean")
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    spine = spark.range(lo // 60, hi // 60 + 1).select(F.timestamp_seconds(F.col("id") * 60).alias("minute"))
    dense = spine.join(per_minute, "minute", "left").fillna(0, ["n_in", "n_dead"])
    run = prefix_scan(dense, ["minute"], {"cum_in": ("sum", "n_in"), "cum_dead": ("sum", "n_dead")}, inclusive=True)
    earlier = run.select(
        (F.col("minute") + F.expr(f"INTERVAL {span_minutes} MINUTES")).alias("minute"),
        F.col("cum_in").alias("prev_in"),
        F.col("cum_dead").alias("prev_dead"),
    )
    rolled = run.join(earlier, "minute", "left").select(
        "minute",
        (F.col("cum_in") - F.coalesce("prev_in", F.lit(0))).cast("long").alias("ingested"),
        (F.col("cum_dead") - F.coalesce("prev_dead", F.lit(0))).cast("long").alias("dead"),
    )
    ratio = F.when(F.col("ingested") == 0, F.lit(None).cast("double")).otherwise(F.col("dead") / F.col("ingested"))
    return rolled.withColumn("ratio", ratio).withColumn("met", F.col("ratio") < F.lit(objective))


def hourly_postcode_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Final minute counts rolled up to hours for long retention."""
    counts = window_counts(classified_valid(spark, base))
    return counts.groupBy("postcode", _hour("window_start").alias("hour")).agg(
        F.sum("count").cast("long").alias("count"), F.count(F.lit(1)).alias("windows")
    )


def peak_open_window_state(spark: SparkSession, base: str, bytes_per_window: int = 100, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Most postcode windows open at once per hour of arrival.

    A window opens at its first counted row and closes at the first arrival
    reaching its end plus the grace period. The open count after each message
    is a running sum of these +1/-1 events; it only changes at them, so the
    peak of an hour is the largest count after an event of the hour, or the
    count carried into the hour's first message.
    """
    classified = classified_valid(spark, base, settings)
    counted = _counted(classified)
    opens = counted.groupBy("postcode", "window_start").agg(F.min("pos").alias("pos"), F.first("first_expire").alias("close_pos"))
    events = opens.select("pos", F.lit(1).alias("delta")).unionByName(
        opens.where(F.col("close_pos").isNotNull()).select(F.col("close_pos").alias("pos"), F.lit(-1).alias("delta"))
    )
    # The first message of each hour; copies cannot change a minimum.
    messages = web_events(spark, base).select(*ORDER).withColumn("pos", arrival_position(*ORDER))
    hour_first = messages.groupBy(_hour("received_at").alias("hour")).agg(F.min("pos").alias("pos")).select("pos", F.lit(0).alias("delta"))
    per_pos = events.unionByName(hour_first).groupBy("pos").agg(F.sum("delta").alias("delta"))
    running = prefix_scan(per_pos, ["pos"], {"open": ("sum", "delta")}, inclusive=True)
    peak = running.groupBy(truncate_seconds(F.col("pos").getField("received_at"), 3600).alias("hour")).agg(
        F.max("open").cast("long").alias("peak_open")
    )
    return peak.withColumn("est_bytes", F.col("peak_open") * F.lit(bytes_per_window))


def watermark_delay_tuning(spark: SparkSession, base: str, max_delay_s: int = 600, target: float = 0.001, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Smallest out-of-orderness bound keeping too-late rows under the target share.

    The mark a row meets does not depend on the bound, so a row is too late
    under bound ``d`` exactly when ``lag = M - E - grace >= d``; a histogram
    of lags answers every ``d`` at once.
    """
    events = web_events(spark, base)
    valid = _windowed(routed_of(events, settings, valid_only=True), settings)
    marked = with_high_water(valid.select("topic", "pos", "timestamp", "window_end_s"), _valid_arrivals(events, settings))
    lag = F.col("high_water_s") - F.col("window_end_s") - F.lit(settings.allowed_lateness_s)
    clipped = F.when(F.col("high_water_s").isNull() | (lag < 0), F.lit(-1)).when(lag > max_delay_s, F.lit(max_delay_s + 1)).otherwise(lag)
    hist = saved(marked.groupBy("topic", clipped.alias("lag")).agg(F.count(F.lit(1)).alias("n")))
    totals = hist.groupBy("topic").agg(F.sum("n").alias("valid"))
    # too_late(d) = rows with lag >= d; candidates for the answer are 0 and l + 1.
    suffix = Window.partitionBy("topic").orderBy(F.col("lag").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = hist.withColumn("ge", F.sum("n").over(suffix)).withColumn("gt", F.col("ge") - F.col("n")).join(totals, "topic")
    limit = F.col("valid") * F.lit(target)

    def too_late_at(d: int):
        # ge falls as lag grows: the count at the smallest lag >= d is the largest.
        return F.coalesce(F.max(F.when(F.col("lag") >= d, F.col("ge"))), F.lit(0)).cast("long")

    cand = F.when(
        (F.col("lag") >= 0) & (F.col("lag") + 1 <= max_delay_s) & (F.col("gt") <= limit), F.col("lag") + 1
    )
    per_topic = h.groupBy("topic", "valid").agg(
        too_late_at(0).alias("at0"),
        F.min(cand).alias("cand"),
        too_late_at(settings.out_of_orderness_s).alias("too_late_default"),
        F.collect_list(F.struct("lag", "ge", "n")).alias("_hist"),
    )
    best = F.when(F.col("at0") <= F.col("valid") * F.lit(target), F.lit(0)).otherwise(F.col("cand")).cast("int")
    out = per_topic.withColumn("best_delay_s", best)
    # too_late(best): rows with lag >= best, from the histogram (at most max_delay_s + 3 entries).
    at_best = F.aggregate(
        F.col("_hist"), F.lit(0).cast("long"), lambda acc, x: acc + F.when(x["lag"] >= F.col("best_delay_s"), x["n"]).otherwise(F.lit(0)).cast("long")
    )
    return out.select(
        "topic",
        "best_delay_s",
        F.when(F.col("best_delay_s").isNull(), F.lit(None).cast("long")).otherwise(at_best).alias("too_late"),
        "too_late_default",
    )


def late_row_share_per_postcode(spark: SparkSession, base: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Per postcode: valid rows, rows accepted late, rows too late, and the
    share of valid rows that arrived too late, to see whether lateness sits
    on a few keys."""
    c = classified_valid(spark, base, settings)
    agg = c.groupBy("postcode").agg(
        F.count(F.lit(1)).alias("valid"),
        F.count_if(F.col("class") == CLASS_LATE_ACCEPTED).alias("late_accepted"),
        F.count_if(F.col("class") == CLASS_TOO_LATE).alias("too_late"),
    )
    return agg.withColumn("too_late_share", F.col("too_late") / F.col("valid"))
