"""Resends, sessions and the funnel on made-up page views, and over the captured feeds."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from pageflow.plans import visitors
from pageflow.session import scratch_path

START = dt.datetime(2024, 1, 1, 11, 59, 58, tzinfo=dt.timezone.utc)
RAW = "topic string, partition int, offset bigint, received_at timestamp, user_id bigint, postcode string, webpage string, timestamp bigint"
CLEAN = "feed string, topic string, partition int, offset bigint, received_at timestamp, event_time timestamp, user_id bigint, postcode string, webpage string"


def test_resends_are_dropped(spark):
    rng = random.Random(2)
    # Many equal payloads, nulls among them, around a full minute of arrival.
    rows = []
    for i in range(400):
        arrived = START + dt.timedelta(milliseconds=rng.choice([250, 500, 1000]) * i // 2)
        rows.append(("t", i % 2, i, arrived, rng.choice([1, None]), "N1", rng.choice(["a", None]), rng.choice([7, 8])))
    kept = {r.offset for r in visitors.without_resends(spark.createDataFrame(rows, RAW)).collect()}
    second = dt.timedelta(seconds=1)
    resent = {b[2] for a in rows for b in rows if a[:2] == b[:2] and a[4:] == b[4:] and a[2] < b[2] and dt.timedelta(0) <= b[3] - a[3] <= second}
    assert kept == {r[2] for r in rows} - resent and resent


def _views(spark, gaps, user=1, pages=None):
    at, rows = START, []
    for i, gap in enumerate(gaps):
        at += dt.timedelta(seconds=gap)
        rows.append(("web" if i % 2 else "app", "t", 0, i, at, at, user, f"P{i}", pages[i] if pages else f"site/{i}"))
    return spark.createDataFrame(rows, CLEAN)


def test_a_session_ends_after_more_than_the_gap(spark):
    views = _views(spark, [0, 1800, 1800, 1801, 1, 5000]).union(_views(spark, [0], None))
    found = {(r.views, r.entry.webpage, r.exit.webpage, tuple(r.feeds)) for r in visitors.sessions_of(views).collect()}
    assert found == {(3, "site/0", "site/2", ("app", "web")), (2, "site/3", "site/4", ("app", "web")), (1, "site/5", "site/5", ("web",))}
    assert visitors.sessions_of(views, gap_s=0).count() == 6
    assert visitors.sessions_of(views.where("false")).count() == 0


def test_marks_follow_the_order_of_views(spark):
    pages = ["a/checkout", "a/products?x", None, "a/checkout.html", "a/checkout", "a/products/1"]
    session = visitors.sessions_of(_views(spark, [0, 0, 5, 5, 4000, 5], pages=pages), marks={n: visitors.section() == n for n in ("products", "checkout")})
    rows = session.select("views", (F.col("last_checkout") > F.col("first_products")).alias("through")).collect()
    assert {(r.views, r.through) for r in rows} == {(4, True), (2, False)}


def test_table_and_sessions_over_all_feeds(spark, sf001):
    out = scratch_path(spark, "unified-test")
    table = visitors.unified_event_table(spark, sf001, out)
    rows = table.collect()
    assert {r.feed for r in rows} == {"web", "app", "legacy"}
    assert visitors.unified_event_table(spark, sf001, out).count() == len(rows)
    times = defaultdict(list)
    for r in rows:
        if r.user_id is not None:
            times[r.user_id].append(r.event_time.timestamp())
    starts = sum(1 + sum(b - a > 1800 for a, b in zip(sorted(t), sorted(t)[1:], strict=False)) for t in times.values())
    sessions = visitors.visitor_sessions(spark, sf001).collect()
    assert len(sessions) == starts and sum(r.views for r in sessions) == sum(map(len, times.values()))
    assert visitors.checkout_funnel(spark, sf001).agg(F.sum("sessions")).first()[0] == len(sessions)
