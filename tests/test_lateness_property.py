"""Lateness classes from first arrivals equal a row-by-row replay."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pageflow.config import PipelineSettings
from pageflow.plans import replay
from rows import events

E0 = 1704067200

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(min_value=0, max_value=900)),
    min_size=1,
    max_size=40,
)


def _brute(times, s: PipelineSettings):
    mark = None
    out = []
    for t in times:
        end = t - t % s.window_s + s.window_s
        if mark is None or mark < end + s.close_after_s:
            out.append("on_time")
        elif mark < end + s.expire_after_s:
            out.append("late_accepted")
        else:
            out.append("too_late")
        mark = t if mark is None else max(mark, t)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, delay=st.sampled_from([0, 5, 59, 61, 130]), minutes=st.sampled_from([1, 2]))
def test_classes_match_row_by_row_replay(spark, rows, delay, minutes):
    s = PipelineSettings(out_of_orderness_s=delay, window_minutes=minutes, as_of_s=E0 + 7200)
    data = [(i, pc, "/p", E0 + dt) for i, (pc, dt) in enumerate(rows)]
    c = replay.classified_of(events(spark, data), s)
    got = [r["class"] for r in c.orderBy("offset").collect()]
    assert got == _brute([E0 + dt for _, dt in rows], s)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 600)), min_size=1, max_size=30),
    marks=st.lists(st.one_of(st.none(), st.integers(0, 600)), min_size=4, max_size=4),
)
def test_combined_partition_marks_match_row_by_row(spark, rows, marks):
    from pyspark.sql import functions as F

    from pageflow.operators.lateness import combined_class, combined_thresholds

    s = PipelineSettings(as_of_s=E0 + 7200)
    parts = [("t", p) for p in range(4)]  # partition 3 may stay silent
    state = {("t", p): (None if m is None else E0 + m) for p, m in zip(range(4), marks)}
    data = [("t", p, i, E0 + dt) for i, (p, dt) in enumerate(rows)]
    df = spark.createDataFrame(data, "topic string, partition int, offset long, timestamp long")
    df = df.withColumn("pos", F.struct("offset")).withColumn("end_minute", ((F.col("timestamp") - F.pmod("timestamp", F.lit(60)) + 60) / 60).cast("long"))
    table, _, release = combined_thresholds(df, "pos", s, parts, {k: v for k, v in state.items() if v is not None})
    got = [r["class"] for r in df.join(table, "end_minute", "left").withColumn("class", combined_class(F.col("pos"))).orderBy("offset").collect()]

    per = dict(state)
    expected = []
    for _, p, _, t in data:
        known = [per[q] for q in parts]
        mark = None if any(v is None for v in known) else min(known)
        end = t - t % 60 + 60
        if mark is None or mark < end + s.close_after_s:
            expected.append("on_time")
        elif mark < end + s.expire_after_s:
            expected.append("late_accepted")
        else:
            expected.append("too_late")
        per[("t", p)] = t if per[("t", p)] is None else max(per[("t", p)], t)
    release()
    assert got == expected


def test_a_large_minute_table_is_joined_by_shuffle(spark, monkeypatch):
    from pageflow.operators import lateness

    data = [(i, "A", "/p", E0 + t) for i, t in enumerate([0, 70, 30, 200, 20, 210])]
    s = PipelineSettings(as_of_s=E0 + 7200)
    monkeypatch.setattr(lateness, "BROADCAST_MINUTES", 0)
    monkeypatch.setattr(lateness, "SMALL_SCAN_ROWS", 0)
    got = [r["class"] for r in replay.classified_of(events(spark, data), s).orderBy("offset").collect()]
    assert got == _brute([t for _, _, _, t in data], s)
