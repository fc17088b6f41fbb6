"""Jobs on stored outputs: each is run twice, and the second run changes nothing."""

from pathlib import Path

from pyspark.sql import functions as F

from pageflow.plans import  replay, stored
from pageflow.session import checkpoint_root


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_erasure_removes_only_the_visitors_lines(spark):
    # Made-up lines of three days; on the last one only the erased visitor was there.
    lines = [("2024-05-01", '{"user_id":7,"postcode":"a\\n\\"b"}'), ("2024-05-01", '[LATE] {"user_id":7}'), ("2024-05-01", '[LATE] {"user_id":70}')]
    lines += [("2024-05-02", '{"user_id":null}'), ("2024-05-02", '{"user_id":8}'), ("2024-05-03", '{"user_id":7}')]
    days = stored.DailyLines(spark, "lines", spark.createDataFrame(lines, "received_at string, line string"))
    untouched = {r._metadata.file_path for r in days.read().where("dt = '2024-05-02'").select("_metadata").collect()}
    report = {(str(r.day), r.removed, r.kept) for r in days.erase([7, 9]).collect()}
    assert report == {("2024-05-01", 2, 1), ("2024-05-02", 0, 2), ("2024-05-03", 1, 0)}
    left = [(d, line) for d, line in lines if '"user_id":7' not in line.replace(":70", "")]
    assert sorted((r.dt, r.line) for r in days.read().collect()) == sorted(left)
    assert {r._metadata.file_path for r in days.read().where("dt = '2024-05-02'").select("_metadata").collect()} == untouched
    assert days.erase([7, 9]).agg(F.sum("removed")).first()[0] == 0


def _bytes(root):
    return sum(path.stat().st_size for path in Path(root.removeprefix("file:")).rglob("part-*"))


def test_stored_lines_take_little_space(spark):
    lines = spark.range(5000).selectExpr("'2024-05-01' as received_at", """'{"user_id":' || id % 9 || ',"postcode":"AB1"}' as line""")
    days = stored.DailyLines(spark, "small", lines)
    assert 0 < _bytes(days.path) < 20_000
    days.erase([3])
    assert days.read().count() == 5000 - 556
    assert 0 < _bytes(days.path) < 20_000


def _steps_stored_by(spark, query):
    """The tables that ``query`` stores on its way."""
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.glob("step-*"))
    query()
    return [spark.read.parquet(str(path)) for path in set(root.glob("step-*")) - before]


def test_replay_stores_only_columns_that_its_outputs_show(spark, sf001):
    steps = _steps_stored_by(spark, lambda: stored.archive_recount_merge(spark, sf001))
    messages = [step.columns for step in steps if "webpage" in step.columns]
    assert [sorted(columns) for columns in messages] == [
        ["class", "postcode", "reason", "timestamp", "user_id", "webpage", "window_end", "window_start"]
    ]


def test_windows_without_a_watermark_are_flushed_at_the_end(spark, sf001):
    open_at_end = replay.on_time_emission(spark, sf001).where("not closed_by_watermark").drop("closed_by_watermark")
    assert _rows(open_at_end) == _rows(replay.end_of_input_flush(spark, sf001)) != []
