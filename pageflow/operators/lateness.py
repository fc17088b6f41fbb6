"""Event-time lateness without a global ordered scan.

Let ``M`` be the largest valid event time of the rows that arrived strictly
before a row, and ``E`` the end of the row's window. The row is on time while
``M < E + close``, accepted late while ``E + close <= M < E + expire`` and too
late after that.

``M`` only grows with arrival, so ``M >= v`` holds exactly for the rows after
the *first arrival whose event time reaches v*. Writing ``F(v)`` for that
arrival position, a row is too late iff ``F(E + expire) < pos`` and late iff
``F(E + close) < pos``. ``F`` is a suffix minimum over event time, which
reduces to one tiny row per event-time minute:

* a map-side partial aggregation gives, per minute, the first arrival at or
  after each needed second of the minute (copies and hot keys collapse
  before the shuffle);
* a suffix minimum over the minutes that hold data, plus one probe per
  window end, gives ``F`` at every window end;
* the rows meet that table, counted first, in a broadcast join when it is
  small enough, and in a shuffle join otherwise.

A mark combined over partitions (the minimum of per-partition marks) works
the same way per partition, taking the latest of the partitions' first
arrivals. The result is exact for any arrival order and adds no full-data
shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageflow.config import CLASS_LATE_ACCEPTED, CLASS_ON_TIME, CLASS_TOO_LATE, PipelineSettings
from pageflow.operators.scan import prefix_scan

# A minute table up to this many rows, some 50 MB, is broadcast to the rows it classifies.
BROADCAST_MINUTES = 200_000
# Up to this many rows, the suffix minimum over held minutes runs in one task.
SMALL_SCAN_ROWS = 500_000


def arrival_position(*order_cols: str) -> Column:
    """A comparable struct giving a row's place in arrival order."""
    return F.struct(*[F.col(c) for c in order_cols])


def first_reaching(
    rows: DataFrame,
    value_col: str,
    pos_col: str,
    offsets: Mapping[str, int],
    end_minutes: DataFrame | None = None,
    window_minutes: int = 1,
) -> tuple[DataFrame, int]:
    """Per window-end minute ``x``, the first arrival whose value reaches ``60 x + off``.

    Returns ``(table, rows)``: the table has ``end_minute`` and, for each
    named offset, ``first_<name>``, the smallest ``pos`` among rows with
    ``value >= 60 * end_minute + off`` (null when none). The end minutes are
    those of the windows holding the rows' values, or ``end_minutes`` if
    given. Values are non-negative epoch seconds.

    Only minutes that hold values are materialised: for a threshold in
    minute ``y`` at second ``r``, the answer is the smaller of the first
    arrival in ``y`` at or after second ``r`` (an exact lookup) and the
    suffix minimum over the held minutes after ``y``. The suffix minimum is
    one ordered pass over the held minutes plus one probe per end minute and
    offset; it runs in one task while small and as a distributed scan beyond.
    """
    value = F.col(value_col)
    rems = sorted({off % 60 for off in offsets.values()})
    minute = F.floor(value / F.lit(60)).cast("long")
    sec = value - minute * F.lit(60)
    per_minute = (
        rows.where(value.isNotNull())
        .select(minute.alias("minute"), sec.alias("sec"), F.col(pos_col).alias("pos"))
        .groupBy("minute")
        .agg(
            F.min("pos").alias("first_all"),
            *[F.min(F.when(F.col("sec") >= F.lit(r), F.col("pos"))).alias(f"first_ge_{r}") for r in rems],
        )
    )
    # The minute table is small; materialise it once so that its size and the
    # later joins read the same rows.
    per_minute = per_minute.checkpoint(eager=True)
    pos_type = per_minute.schema["first_all"].dataType
    end_of = (F.floor(F.col("minute") / F.lit(window_minutes)) * F.lit(window_minutes) + F.lit(window_minutes)).cast("long")
    if end_minutes is None:
        # End minutes follow from the held minutes: one job sizes both.
        sizes = per_minute.agg(F.count(F.lit(1)).alias("held"), F.count_distinct(end_of).alias("ends")).first()
        held, n_ends = int(sizes["held"]), int(sizes["ends"])
        ends = per_minute.select(end_of.alias("end_minute")).distinct()
    else:
        held = per_minute.count()
        ends = end_minutes.select(F.col("end_minute").cast("long")).distinct().checkpoint(eager=True)
        n_ends = ends.count()
    if held == 0 or n_ends == 0:
        cols = ", ".join(f"first_{n} {pos_type.simpleString()}" for n in offsets) if held else ", ".join(f"first_{n} string" for n in offsets)
        return rows.sparkSession.createDataFrame([], "end_minute long, " + cols), 0

    # Probes: for each end minute and offset, the first held minute to look at.
    probes = None
    for name, off in offsets.items():
        p = ends.select("end_minute", F.lit(name).alias("tag"), (F.col("end_minute") + F.lit(off // 60 + 1)).alias("minute"))
        probes = p if probes is None else probes.unionByName(p)
    marks = per_minute.select("minute", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("end_minute"), F.lit(None).cast("string").alias("tag"), "first_all")
    marks = marks.unionByName(probes.select("minute", F.lit(1).alias("kind"), "end_minute", "tag", F.lit(None).cast(pos_type).alias("first_all")))
    order = [F.col("minute").desc(), F.col("kind"), F.col("end_minute"), F.col("tag")]
    if held + n_ends * len(offsets) <= SMALL_SCAN_ROWS:
        down = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        scanned = marks.withColumn("after", F.min("first_all").over(down))
    else:
        scanned = prefix_scan(marks, order, {"after": ("min", "first_all")}, inclusive=True)
    after = scanned.where(F.col("kind") == 1).select("end_minute", "tag", "after")

    table = ends
    for name, off in offsets.items():
        r = off % 60
        exact = per_minute.select((F.col("minute") - F.lit(off // 60)).alias("end_minute"), F.col(f"first_ge_{r}").alias(f"_in_{name}"))
        later = after.where(F.col("tag") == name).select("end_minute", F.col("after").alias(f"_after_{name}"))
        table = table.join(exact, "end_minute", "left").join(later, "end_minute", "left")
        table = table.withColumn(f"first_{name}", F.least(F.col(f"_in_{name}"), F.col(f"_after_{name}"))).drop(f"_in_{name}", f"_after_{name}")
    return table, n_ends


def lateness_thresholds(valid_rows: DataFrame, pos_col: str, settings: PipelineSettings, value_col: str = "timestamp") -> tuple[DataFrame, int]:
    """``first_close`` and ``first_expire`` for every window end minute."""
    return first_reaching(
        valid_rows,
        value_col,
        pos_col,
        {"close": settings.close_after_s, "expire": settings.expire_after_s},
        window_minutes=settings.window_minutes,
    )


def attach(rows: DataFrame, table: DataFrame, size: int, minute_col: str = "end_minute") -> DataFrame:
    """Joins a per-minute table onto rows by the rows' window-end minute."""
    side = F.broadcast(table) if size <= BROADCAST_MINUTES else table
    return rows.join(side, rows[minute_col] == side["end_minute"], "left").drop(side["end_minute"])


def lateness_class(pos: Column, first_close: Column, first_expire: Column) -> Column:
    return (
        F.when(first_expire.isNotNull() & (first_expire < pos), F.lit(CLASS_TOO_LATE))
        .when(first_close.isNotNull() & (first_close < pos), F.lit(CLASS_LATE_ACCEPTED))
        .otherwise(F.lit(CLASS_ON_TIME))
    )


def classify_from_mark(mark_s: Column, window_end_s: Column, settings: PipelineSettings) -> Column:
    """The same classes from a known high-water mark ``M`` in seconds."""
    return (
        F.when(mark_s.isNull(), F.lit(CLASS_ON_TIME))
        .when(mark_s >= window_end_s + F.lit(settings.expire_after_s), F.lit(CLASS_TOO_LATE))
        .when(mark_s >= window_end_s + F.lit(settings.close_after_s), F.lit(CLASS_LATE_ACCEPTED))
        .otherwise(F.lit(CLASS_ON_TIME))
    )


def combined_thresholds(
    valid: DataFrame,
    pos_col: str,
    settings: PipelineSettings,
    partitions: list[tuple[str, int]],
    marks: dict,
    window_minutes: int = 1,
) -> tuple[DataFrame, int]:
    """Thresholds of a watermark combined over topic partitions.

    The combined mark is the minimum over ``partitions`` of each partition's
    largest valid event time, ``marks`` holding each partition's value before
    these rows. It reaches ``v`` before a row exactly when every partition
    either had reached ``v`` already or has a first arrival reaching ``v``
    that precedes the row. So per window end and offset this returns
    ``<name>_unreached`` (some partition never reaches it), and
    ``<name>_first``, the latest of the partitions' first arrivals (null
    when all had reached it before). Rows are ``topic, partition,
    timestamp`` and ``pos_col``.

    The two small tables it builds are persisted, not checkpointed: the
    caller (one micro-batch) unpersists them with ``release`` when done.
    Returns ``(table, rows, release)``.
    """
    offsets = {"close": settings.close_after_s, "expire": settings.expire_after_s}
    value = F.col("timestamp")
    rems = sorted({off % 60 for off in offsets.values()})
    minute = F.floor(value / F.lit(60)).cast("long")
    sec = value - minute * F.lit(60)
    per_minute = (
        valid.select("topic", "partition", minute.alias("minute"), sec.alias("sec"), F.col(pos_col).alias("pos"))
        .groupBy("topic", "partition", "minute")
        .agg(
            F.min("pos").alias("first_all"),
            *[F.min(F.when(F.col("sec") >= F.lit(r), F.col("pos"))).alias(f"first_ge_{r}") for r in rems],
        )
        .persist()
    )
    pos_type = per_minute.schema["first_all"].dataType
    ends = per_minute.select(
        (F.floor(F.col("minute") / F.lit(window_minutes)) * F.lit(window_minutes) + F.lit(window_minutes)).cast("long").alias("end_minute")
    ).distinct()
    known = F.array(
        *[
            F.struct(F.lit(t).alias("topic"), F.lit(int(p)).alias("partition"), F.lit(marks.get((t, p))).cast("long").alias("mark_s"))
            for t, p in partitions
        ]
    )
    # Every window end meets each partition: the fan-out is the partition count.
    grid = ends.select("end_minute", F.explode(known).alias("q")).select("end_minute", "q.topic", "q.partition", "q.mark_s")
    probes = None
    for name, off in offsets.items():
        p = grid.select("topic", "partition", "end_minute", F.lit(name).alias("tag"), (F.col("end_minute") + F.lit(off // 60 + 1)).alias("minute"))
        probes = p if probes is None else probes.unionByName(p)
    held = per_minute.select(
        "topic", "partition", "minute", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("end_minute"), F.lit(None).cast("string").alias("tag"), "first_all"
    )
    rows = held.unionByName(probes.select("topic", "partition", "minute", F.lit(1).alias("kind"), "end_minute", "tag", F.lit(None).cast(pos_type).alias("first_all")))
    # Per partition, the held minutes and probes span the batch's event time,
    # not its row count.
    down = Window.partitionBy("topic", "partition").orderBy(F.col("minute").desc(), "kind", "end_minute", "tag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = rows.withColumn("after", F.min("first_all").over(down)).where(F.col("kind") == 1)
    table = grid
    for name, off in offsets.items():
        r = off % 60
        exact = per_minute.select("topic", "partition", (F.col("minute") - F.lit(off // 60)).alias("end_minute"), F.col(f"first_ge_{r}").alias(f"_in_{name}"))
        later = after.where(F.col("tag") == name).select("topic", "partition", "end_minute", F.col("after").alias(f"_after_{name}"))
        table = table.join(exact, ["topic", "partition", "end_minute"], "left").join(later, ["topic", "partition", "end_minute"], "left")
        v = F.col("end_minute") * F.lit(60) + F.lit(off)
        table = table.withColumn(f"_pre_{name}", F.coalesce(F.col("mark_s") >= v, F.lit(False))).withColumn(
            f"_first_{name}", F.least(F.col(f"_in_{name}"), F.col(f"_after_{name}"))
        )
    out = table.groupBy("end_minute").agg(
        *[
            agg
            for name in offsets
            for agg in (
                (F.count_if(~F.col(f"_pre_{name}") & F.col(f"_first_{name}").isNull()) > 0).alias(f"{name}_unreached"),
                F.max(F.when(~F.col(f"_pre_{name}"), F.col(f"_first_{name}"))).alias(f"{name}_first"),
            )
        ]
    )
    out = out.persist()
    n = out.count()

    def release() -> None:
        out.unpersist()
        per_minute.unpersist()

    return out, n, release


def combined_class(pos: Column) -> Column:
    """Lateness class from a row's position and its combined thresholds."""

    def reached(name: str) -> Column:
        return ~F.col(f"{name}_unreached") & (F.col(f"{name}_first").isNull() | (F.col(f"{name}_first") < pos))

    return (
        F.when(F.col("expire_unreached").isNull(), F.lit(CLASS_ON_TIME))
        .when(reached("expire"), F.lit(CLASS_TOO_LATE))
        .when(reached("close"), F.lit(CLASS_LATE_ACCEPTED))
        .otherwise(F.lit(CLASS_ON_TIME))
    )
