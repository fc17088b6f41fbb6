"""Builders for small hand-made inputs."""

import datetime as dt

EVENT_SCHEMA = (
    "topic string, partition int, offset bigint, received_at timestamp, "
    "user_id bigint, postcode string, webpage string, timestamp bigint"
)
BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def events(spark, rows, topic="web-pageviews-000"):
    """rows: (user_id, postcode, webpage, timestamp[, partition]) in arrival order."""
    out = []
    for i, r in enumerate(rows):
        partition = r[4] if len(r) > 4 else 0
        out.append((topic, partition, i, BASE + dt.timedelta(seconds=i), r[0], r[1], r[2], r[3]))
    return spark.createDataFrame(out, EVENT_SCHEMA)
