"""Queries whose results are approximate or not fixed by SQL, checked
against exact or brute-force computations and round trips."""

import os
from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F

from oracle import duck
from pageflow.config import PipelineSettings
from pageflow.plans import  messages, planning, quality, replay
from pageflow.plans.replay_sql import CLASSIFIED_CTE


def test_distinct_visitors_exact_when_small(spark, sf01):
    got = {(r["postcode"], r["hour"]): (r["visitors"], r["rows"]) for r in quality.approx_distinct_visitors(spark, sf01).collect()}
    exact = duck(sf01).execute(
        CLASSIFIED_CTE
        + """SELECT postcode, to_timestamp("timestamp" - "timestamp" % 3600) AS hour, count(DISTINCT user_id) AS v, count(*) AS n
             FROM routed WHERE reason IS NULL AND user_id IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    assert len(got) == len(exact)
    for postcode, hour, v, n in exact:
        visitors, rows = got[(postcode, hour.replace(tzinfo=None))]
        assert rows == n
        if v < 100:
            assert visitors == v
        else:
            assert abs(visitors - v) <= 0.02 * v


def test_delay_quantiles_within_rank_error(spark, sf001):
    got = quality.arrival_delay_quantiles(spark, sf001).collect()
    delays = duck(sf001).execute(
        CLASSIFIED_CTE
        + """SELECT topic, "partition", to_timestamp((epoch_us(received_at) // 3600000000) * 3600) AS hour,
                    list(epoch_us(received_at) / 1e6 - "timestamp" ORDER BY 1) AS d
             FROM routed WHERE reason IS NULL GROUP BY ALL"""
    ).fetchall()
    exact = {(t, p, h.replace(tzinfo=None)): sorted(d) for t, p, h, d in delays}
    for r in got:
        d = exact[(r["topic"], r["partition"], r["hour"])]
        assert r["rows"] == len(d)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"), (0.999, "p999")):
            value = r[col]
            lo = sum(1 for x in d if x < value - 1e-9)
            hi = sum(1 for x in d if x <= value + 1e-9)
            target = q * len(d)
            assert lo - 0.01 * len(d) - 1 <= target <= hi + 0.01 * len(d) + 1


def test_forecast_matches_brute_force(spark, sf001):
    got = {(r["postcode"], r["hour"]): (r["forecast"], r["actual"]) for r in planning.traffic_forecast_per_postcode(spark, sf001).collect()}
    counts = replay.pageview_window_replay(spark, sf001).toPandas()
    counts["hour"] = counts.window_start.dt.floor("h")
    hourly = counts.groupby(["postcode", "hour"])["count"].sum().to_dict()
    first = {}
    for (pc, h) in hourly:
        first[pc] = min(first.get(pc, h), h)
    last = max(h for _, h in hourly)
    expected = {}
    for (pc, h), n in hourly.items():
        target = h + pd.Timedelta(hours=1)
        day = hourly.get((pc, target - pd.Timedelta(hours=24)), 0)
        covered = target - pd.Timedelta(hours=24) >= first[pc]
        fc = 0.5 * n + 0.5 * day if covered else float(n)
        actual = None if target > last else hourly.get((pc, target), 0)
        expected[(pc, target.to_pydatetime())] = (fc, actual)
    assert got == expected


def test_peak_open_windows_match_a_sweep(spark, sf001):
    got = {r["hour"]: r["peak_open"] for r in replay.peak_open_window_state(spark, sf001).collect()}
    c = replay.classified_messages(spark, sf001).select("received_at", "partition", "offset", "topic", "postcode", "timestamp", "reason", "class")
    rows = sorted(tuple(r) for r in c.collect())
    s = PipelineSettings()
    mark = None
    open_windows = {}
    peaks = defaultdict(int)
    for received_at, _, _, _, postcode, t, reason, cls in rows:
        if reason is None:
            if cls != "too_late":
                open_windows[(postcode, t - t % 60)] = True
            mark = t if mark is None else max(mark, t)
        if mark is not None:
            open_windows = {k: v for k, v in open_windows.items() if mark < k[1] + 60 + s.expire_after_s}
        hour = received_at.replace(minute=0, second=0, microsecond=0)
        peaks[hour] = max(peaks[hour], len(open_windows))
    assert got == dict(peaks)


def test_dead_letter_records_carry_key_and_line(spark, sf001):
    recs = messages.dead_letter_records(spark, sf001)
    dead = replay.dead_letter_sink(spark, sf001)
    assert recs.count() == dead.count()
    joined = recs.join(dead, (recs["source_topic"] == dead["topic"]) & (recs["source_partition"] == dead["partition"]) & (recs["source_offset"] == dead["offset"]))
    assert joined.where(F.decode("value", "UTF-8") != F.col("line")).count() == 0


def test_repaired_dead_letters_become_valid(spark, sf001):
    republished = planning.replay_dead_letters(spark, sf001)
    assert republished.where(F.col("original_reason") == "too_late").count() == 0
    decoded = messages.decode_records(
        republished.select("key", "value", F.col("source_topic").alias("topic"), F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset")),
        messages.writer_schemas(spark, sf001),
    )
    assert decoded.where("error IS NOT NULL").count() == 0


def test_schema_version_mix_against_headers(spark, sf001):
    got = {(r["hour"], r["schema_id"]): (r["messages"], r["registered"], r["decoded"]) for r in messages.schema_version_mix(spark, sf001).collect()}
    rows = duck(sf001).execute(
        """WITH h AS (
             SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour,
                    CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
                         THEN ('0x' || substr(hex(value), 3, 8))::BIGINT::INTEGER END AS sid
             FROM pageview_messages)
           SELECT hour, sid, count(*), sid IN (SELECT schema_id FROM writer_schemas WHERE subject = 'app-pageviews-value')
           FROM h GROUP BY ALL"""
    ).fetchall()
    decoded = messages.decode_avro_messages(spark, sf001).join(
        messages.topic_scan(spark, sf001).select("topic", "partition", "offset", "broker_time"), ["topic", "partition", "offset"]
    )
    per = {(r["h"], r["schema_id"]): r["n"] for r in decoded.groupBy(F.date_trunc("hour", "broker_time").alias("h"), "schema_id").count().withColumnRenamed("count", "n").collect()}
    assert len(got) == len(rows)
    for hour, sid, n, registered in rows:
        key = (hour.replace(tzinfo=None), sid)
        assert got[key][:2] == (n, bool(registered))
        assert got[key][2] == per.get(key, 0)


def test_key_consistency_by_brute_force(spark, sf001):
    got = {(r["topic"], r["partition"], r["offset"]) for r in messages.key_postcode_consistency(spark, sf001).collect()}
    keys = {(r["topic"], r["partition"], r["offset"]): r["key"] for r in messages.topic_scan(spark, sf001).select("topic", "partition", "offset").join(
        spark.read.parquet(f"{sf001}/pageview_messages.parquet").select("topic", "partition", "offset", "key"), ["topic", "partition", "offset"]
    ).collect()}
    expected = set()
    for r in messages.decode_avro_messages(spark, sf001).collect():
        k = (r["topic"], r["partition"], r["offset"])
        if keys[k] is None or bytes(keys[k]) != r["postcode"].encode("utf-8"):
            expected.add(k)
    assert got == expected
