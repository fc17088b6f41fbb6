"""The visitor table on made-up views in any order of days, and over the captured feeds."""

import datetime as dt
import random
from collections import Counter, defaultdict

from pageflow.plans import history, visitors
from pageflow.session import scratch_path

EVENTS = "received_at timestamp, event_time timestamp, user_id bigint, postcode string"
NOON = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def expected(rows):
    seen = defaultdict(list)
    for _, at, user, postcode in rows:
        if user is not None:
            seen[user].append((at, postcode))
    table = set()
    for user, views in seen.items():
        times = [at for at, _ in views]
        count = Counter(postcode for _, postcode in views)
        main = min(count, key=lambda p: (-count[p], p.encode()))
        table.add((user, min(times).timestamp(), max(times).timestamp(), len(views), len({t.astimezone(dt.timezone.utc).date() for t in times}), main))
    return table


def found(df):
    return {(r.user_id, r.first_seen.timestamp(), r.last_seen.timestamp(), r.views, r.active_days, r.main_postcode) for r in df.collect()}


def test_days_in_any_order_give_the_same_visitors(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(300):
        at = NOON + dt.timedelta(hours=rng.randrange(72))
        # Some views arrive the day after they happened.
        rows.append((at + dt.timedelta(hours=rng.choice([0, 0, 13])), at, rng.choice([None, 1, 2, 3, 4, 5]), rng.choice(["N1", "n1", "N1 ", "É"])))
    events = spark.createDataFrame(rows, EVENTS)
    days = sorted({r[0].date() for r in rows})
    for order in (days, [*days[::-1], days[0], days[-1]]):
        table = history.VisitorTable(spark, scratch_path(spark, "visitors-test"))
        assert table.read().count() == 0
        for day in order:
            table.load(events, day)
        assert found(table.read()) == expected(rows)


def test_a_load_that_failed_is_repeated(spark):
    rows = [(NOON, NOON, 1, "N1"), (NOON + dt.timedelta(1), NOON, 1, "N2"), (NOON + dt.timedelta(1), NOON, 1, "N2")]
    events, path = spark.createDataFrame(rows, EVENTS), scratch_path(spark, "visitors-test")
    table = history.VisitorTable(spark, path)
    table.load(events, NOON.date())
    # What a load leaves behind that ended before it was listed.
    table._read("sums", history._SUMS, 1).write.parquet(f"{path}/sums/2")
    assert found(table.read()) == expected(rows[:1])
    table.load(events, NOON.date() + dt.timedelta(1))
    assert found(table.read()) == expected(rows)


def test_visitors_of_all_feeds(spark, sf001):
    events = visitors.unified_event_table(spark, sf001).select("received_at", "event_time", "user_id", "postcode")
    out = scratch_path(spark, "visitors-test")
    first = found(history.visitor_history(spark, sf001, out))
    assert first == expected(map(tuple, events.collect()))
    assert found(history.visitor_history(spark, sf001, out)) == first
