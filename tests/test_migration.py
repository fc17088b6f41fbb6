"""Moving topics to more partitions: order, gaps, and where the group goes on."""

import datetime as dt
from collections import defaultdict

from pageflow.plans import migration
from pageflow.session import scratch_path
from pageflow.sources.tables import APP_MESSAGES, SCHEMAS, app_messages, offset_commits
from pageflow.streaming.job import committed_offsets

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def check_laws(messages, places, partitions):
    key_of = {(r.topic, r.partition, r.offset): r.key and bytes(r.key) for r in messages}
    assert len(places) == len(key_of) == len({(p.topic, p.partition, p.offset) for p in places})
    new, home, order = defaultdict(list), defaultdict(set), defaultdict(list)
    for p in places:
        key = key_of[p.topic, p.partition, p.offset]
        new[p.topic, p.new_partition].append((p.new_offset, p.unread))
        if key is not None:
            home[p.topic, key].add(p.new_partition)
            order[p.topic, p.partition, key].append((p.offset, p.new_offset))
    assert all(len(h) == 1 for h in home.values()) and all(0 <= n < partitions for _, n in new)
    for rows in new.values():
        assert [offset for offset, _ in sorted(rows)] == list(range(len(rows)))
        unread = [u for _, u in sorted(rows)]
        assert unread == sorted(unread)
    for rows in order.values():
        assert [n for _, n in sorted(rows)] == sorted(n for _, n in rows)


def test_order_survives_a_clock_that_steps_back(spark):
    # Made-up records: few keys, an empty and a missing one, and times that fall as offsets rise.
    rows = [
        ([b"a", b"b", b"", None][i % 4], b"v", f"t{i % 2}", i % 3, i * 2, START + dt.timedelta(seconds=(i * 37) % 100), 1)
        for i in range(240)
    ]
    messages = spark.createDataFrame(rows + rows[:9], SCHEMAS[APP_MESSAGES])
    starts = spark.createDataFrame([("t0", 0, 100), ("t0", 1, 0), ("t1", 2, 10_000)], "topic string, partition int, start bigint")
    places = migration.new_places(messages, starts, 5).collect()
    check_laws(messages.collect(), places, 5)
    unread = {(p.topic, p.partition, p.offset) for p in places if p.unread}
    read = {("t0", 0): 100, ("t1", 2): 10_000}
    assert unread == {(r[2], r[3], r[4]) for r in rows if r[4] >= read.get((r[2], r[3]), 0)}
    commits = migration.group_starts(migration.new_places(messages, starts, 50), "g", 50)
    assert commits.count() == 100
    assert migration.new_places(messages.where("false"), starts, 5).count() == 0


def test_group_goes_on_in_the_new_topic(spark, sf001):
    out = scratch_path(spark, "migration-test")
    places = migration.topic_migration(spark, sf001, out=out).collect()
    old = app_messages(spark, sf001).collect()
    check_laws(old, places, 12)
    assert len({(p.topic, p.new_partition) for p in places}) == 12 * len({p.topic for p in places})
    starts = committed_offsets(offset_commits(spark, out), "pv-minute-counter-old")
    ahead = app_messages(spark, out).join(starts, ["topic", "partition"]).where("offset >= start").collect()
    unread = {(p.topic, p.partition, p.offset) for p in places if p.unread}
    content = sorted((r.topic, r.timestamp, r.key or b"", r.value or b"") for r in old if (r.topic, r.partition, r.offset) in unread)
    assert sorted((r.topic, r.timestamp, r.key or b"", r.value or b"") for r in ahead) == content and content
