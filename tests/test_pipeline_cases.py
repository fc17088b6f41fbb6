"""The pipeline's documented cases: end-to-end counts, validation rules and
their bounds, window bounds, rendering, and a hand-worked lateness trace."""

import json

from pyspark.sql import functions as F

from pageflow.config import PipelineSettings
from pageflow.functions.render import window_line
from pageflow.plans import replay
from rows import events

T = 1700000000  # falls in [2023-11-14T22:13:00Z, 2023-11-14T22:14:00Z)
AS_OF = T + 100
SETTINGS = PipelineSettings(as_of_s=AS_OF)


def _run(spark, rows, settings=SETTINGS):
    classified = replay.classified_of(events(spark, rows), settings)
    counts = {r["postcode"]: r["count"] for r in replay.window_counts(classified).collect()}
    dead = replay.dead_letters_of(classified).collect()
    raw = classified.count()
    return raw, len(dead), counts, classified


def test_three_valid_events_counted_per_postcode(spark):
    raw, dlq, counts, _ = _run(spark, [(1, "SW19", "/home", T), (2, "SW19", "/about", T + 10), (3, "E14", "/contact", T + 20)])
    assert (raw, dlq, counts) == (3, 0, {"SW19": 2, "E14": 1})


def test_old_and_future_events_are_dead_lettered(spark):
    raw, dlq, counts, _ = _run(spark, [(1, "SW19", "/home", T), (2, "E14", "/about", 1500000000), (3, "N1", "/shop", AS_OF + 7200)])
    assert (raw, dlq, counts) == (3, 2, {"SW19": 1})


def test_blank_postcodes_are_dead_lettered(spark):
    raw, dlq, counts, _ = _run(spark, [(1, "SW19", "/home", T), (2, "", "/about", T + 10), (3, "  ", "/contact", T + 20)])
    assert (raw, dlq, counts) == (3, 2, {"SW19": 1})


def _reasons(spark, rows, settings=SETTINGS):
    c = replay.classified_of(events(spark, rows), settings)
    return [r["reason"] for r in c.orderBy("offset").collect()]


def test_single_field_changes(spark):
    base = (1, "SW19", "/home", T)
    cases = [
        (base, None),
        ((1, None, "/home", T), "blank_postcode"),
        ((1, "  ", "/home", T), "blank_postcode"),
        ((1, "SW19", "/home", 1500000000), "old_timestamp"),
        ((1, "SW19", "/home", AS_OF + 7200), "future_timestamp"),
        ((1, "SW19", "/home", 0), "old_timestamp"),
        ((1, "SW19", "/home", AS_OF - 10), None),
    ]
    assert _reasons(spark, [c for c, _ in cases]) == [r for _, r in cases]


def test_white_space_and_bounds(spark):
    cases = [
        ((1, "\t\n", "/p", T), "blank_postcode"),
        ((1, "\u2003", "/p", T), "blank_postcode"),
        ((1, "\u001f", "/p", T), "blank_postcode"),
        ((1, "\u00a0", "/p", T), None),
        ((1, " N1 ", "/p", T), None),
        ((1, "SW19", "/p", 1577836799), "old_timestamp"),
        ((1, "SW19", "/p", 1577836800), None),
        ((1, "SW19", "/p", AS_OF + 3600), None),
        ((1, "SW19", "/p", AS_OF + 3601), "future_timestamp"),
        ((1, "SW19", "/p", 9223372036854775807), "future_timestamp"),
        ((1, "", "/p", 0), "blank_postcode"),
        ((1, "SW19", "/p", None), "missing_timestamp"),
    ]
    assert _reasons(spark, [c for c, _ in cases]) == [r for _, r in cases]


def test_valid_postcodes_are_not_trimmed(spark):
    c = replay.classified_of(events(spark, [(1, " N1 ", "/p", T)]), SETTINGS)
    assert replay.window_counts(c).first()["postcode"] == " N1 "


def test_quote_in_postcode_still_renders_json(spark):
    _, _, _, c = _run(spark, [(1, 'a"b', "/p", T)])
    line = replay.emission_log(c.where("reason IS NULL")).first()["line"]
    assert json.loads(line)["postcode"] == 'a"b'


def test_window_line_bounds(spark):
    df = spark.createDataFrame([("SW19", 1704067200, 1704067260, 42), ("E14", 1704067200, 1704067500, 100)], "postcode string, s long, e long, count long")
    df = df.select("postcode", F.timestamp_seconds("s").alias("window_start"), F.timestamp_seconds("e").alias("window_end"), "count")
    lines = [json.loads(r[0]) for r in df.select(window_line()).collect()]
    assert lines[0] == {"postcode": "SW19", "window_start": "2024-01-01T00:00:00Z", "window_end": "2024-01-01T00:01:00Z", "count": 42}
    assert lines[1]["window_end"] == "2024-01-01T00:05:00Z"


def test_adjacent_seconds_fall_in_different_windows(spark):
    settings = PipelineSettings(as_of_s=1704067200 + 3600)
    c = replay.classified_of(events(spark, [(1, "A", "/p", 1704067259), (2, "A", "/p", 1704067260)]), settings)
    starts = [r["window_start_s"] for r in c.orderBy("offset").collect()]
    assert starts == [1704067200, 1704067260]


def test_lateness_boundaries(spark):
    # The second row of each pair sets the mark M at E + 4, 5, 34 and 35 s
    # for a row of the window [0, 60) that arrives after it.
    e0 = 1704067200
    out = []
    for lag in (4, 5, 34, 35):
        rows = [(1, "A", "/p", e0 + 10), (2, "B", "/p", e0 + 60 + lag), (3, "A", "/p", e0 + 20)]
        c = replay.classified_of(events(spark, rows), PipelineSettings(as_of_s=e0 + 3600))
        out.append(c.where("offset = 2").first()["class"])
    assert out == ["on_time", "late_accepted", "late_accepted", "too_late"]


def test_lateness_trace(spark):
    e0 = 1704067200
    times = [10, 70, 20, 100, 30, 101, 40, 200]
    rows = [(i, "SW19", "/p", e0 + t) for i, t in enumerate(times)]
    c = replay.classified_of(events(spark, rows), PipelineSettings(as_of_s=e0 + 3600))
    classes = [r["class"] for r in c.orderBy("offset").collect()]
    assert classes == ["on_time", "on_time", "late_accepted", "on_time", "too_late", "on_time", "too_late", "on_time"]
    log = sorted((r["window_start"].timestamp() - e0, r["seq"], r["count"]) for r in replay.emission_log(c).collect())
    assert log == [(0, 1, 1), (0, 2, 2), (60, 1, 3), (180, 1, 1)]
    assert len(replay.dead_letters_of(c).collect()) == 2
    marks = replay.with_high_water(c.select("pos", "timestamp", "offset")).orderBy("offset").collect()
    assert [None if r["high_water_s"] is None else r["high_water_s"] - e0 for r in marks] == [None, 10, 70, 70, 100, 100, 101, 101]


def test_counts_balance_on_odd_rows(spark):
    rows = [(1, "A", "/p", 1704067200 + (i * 37) % 500) for i in range(60)] + [(2, None, "/p", 1704067200), (3, "B", None, None)]
    c = replay.classified_of(events(spark, rows), PipelineSettings(as_of_s=1704067200 + 3600))
    total = c.count()
    dead = replay.dead_letters_of(c).count()
    counted = replay.window_counts(c).agg(F.sum("count")).first()[0]
    assert total == dead + counted
