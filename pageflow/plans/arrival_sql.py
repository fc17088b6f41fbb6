"""Reference SQL (DuckDB) for the arrival-time queries, used by the tests."""

from pageflow.plans.replay_sql import CLASSIFIED_CTE

_BATCHED = CLASSIFIED_CTE + r"""
, batched AS (
  SELECT *, to_timestamp((epoch_us(received_at) // 10000000) * 10) AS batch_start,
         CASE WHEN reason IS NULL THEN "timestamp" END AS valid_t
  FROM routed
)
"""

DLQ_ROUTED_COUNT_SQL = _BATCHED + r"""
, per AS (SELECT batch_start, count(*) FILTER (WHERE reason IS NOT NULL) AS rejects FROM batched GROUP BY ALL)
SELECT batch_start, rejects, sum(rejects) OVER (ORDER BY batch_start)::BIGINT AS running_total FROM per
"""

WATERMARK_PROGRESS_SQL = _BATCHED + r"""
, per AS (SELECT batch_start, max(valid_t) AS bm FROM batched GROUP BY ALL),
run AS (SELECT batch_start, max(bm) OVER (ORDER BY batch_start) AS mk FROM per)
SELECT batch_start, to_timestamp(mk) AS max_event_time, to_timestamp(mk - 5) AS watermark FROM run
"""

PARTITION_WATERMARKS_SQL = _BATCHED + r"""
, batches AS (SELECT DISTINCT batch_start FROM batched),
parts AS (SELECT topic, p::INT AS "partition" FROM (SELECT DISTINCT topic FROM batched), range(6) r(p)),
per AS (SELECT topic, "partition", batch_start, max(valid_t) AS bm FROM batched GROUP BY ALL),
grid AS (
  SELECT p.topic, p."partition", b.batch_start, per.bm
  FROM batches b CROSS JOIN parts p
  LEFT JOIN per USING (topic, "partition", batch_start)
),
run AS (
  SELECT *, max(bm) OVER (PARTITION BY topic, "partition" ORDER BY batch_start) AS pm FROM grid
),
comb AS (
  SELECT *, CASE WHEN count(pm) OVER w = count(*) OVER w THEN min(pm) OVER w END AS cm
  FROM run WINDOW w AS (PARTITION BY topic, batch_start)
)
SELECT batch_start, topic, "partition", to_timestamp(pm) AS part_max, to_timestamp(cm) AS combined,
       to_timestamp(cm - 5) AS watermark
FROM comb
"""

DLQ_SPIKE_ALERT_SQL = CLASSIFIED_CTE + r"""
, rj AS (
  SELECT received_at, "partition", "offset", topic,
         count(*) OVER (ORDER BY received_at RANGE BETWEEN INTERVAL '299999999 microseconds' PRECEDING AND CURRENT ROW) AS n
  FROM routed WHERE reason IS NOT NULL
),
ep AS (
  SELECT *, sum(CASE WHEN n > 10 THEN 0 ELSE 1 END) OVER (ORDER BY received_at, "partition", "offset", topic
                                                          ROWS UNBOUNDED PRECEDING) AS e
  FROM rj
)
SELECT min(received_at) AS started_at, max(received_at) AS ended_at, max(n) AS peak
FROM ep WHERE n > 10 GROUP BY e
"""

IDLE_PARTITION_DETECTION_SQL = CLASSIFIED_CTE + r"""
, g AS (
  SELECT topic, "partition", received_at,
         lag(received_at) OVER (PARTITION BY topic, "partition" ORDER BY received_at, "offset") AS prev
  FROM msgs
)
SELECT topic, "partition", prev AS gap_start, received_at AS gap_end,
       (epoch_us(received_at) - epoch_us(prev)) / 1e6 AS gap_s
FROM g WHERE (epoch_us(received_at) - epoch_us(prev)) / 1e6 > 300
"""

PEAK_INGEST_RATES_SQL = r"""
WITH a AS (
  SELECT DISTINCT topic, "partition", "offset", received_at FROM pageview_events
  UNION ALL
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM pageview_messages
  UNION ALL
  SELECT DISTINCT topic, "partition", "offset", received_at FROM pageview_json_lines
),
s AS (SELECT topic, epoch_us(received_at) // 1000000 AS sec, count(*) AS n FROM a GROUP BY ALL),
m AS (SELECT topic, epoch_us(received_at) // 60000000 AS mn, count(*) AS n FROM a GROUP BY ALL),
t AS (SELECT topic, count(*) AS c, (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS span FROM a GROUP BY ALL)
SELECT t.topic, (SELECT max(n) FROM s WHERE s.topic = t.topic) AS peak_per_s,
       (SELECT max(n) FROM m WHERE m.topic = t.topic) AS peak_per_min,
       CASE WHEN span > 0 THEN c / span END AS mean_per_s
FROM t
"""

INGESTION_AVAILABILITY_SQL = r"""
WITH msgs AS (SELECT DISTINCT topic, "partition", "offset", received_at FROM pageview_events),
b AS (SELECT epoch_us(min(received_at)) // 60000000 AS lo, epoch_us(max(received_at)) // 60000000 AS hi FROM msgs),
spine AS (SELECT to_timestamp(m * 60) AS minute FROM b, range(b.lo, b.hi + 1) AS r(m)),
days AS (SELECT CAST(minute AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS minutes FROM spine GROUP BY ALL),
live AS (SELECT DISTINCT topic, epoch_us(received_at) // 60000000 AS m FROM msgs),
lpd AS (SELECT topic, CAST(to_timestamp(m * 60) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS live_minutes FROM live GROUP BY ALL),
topics AS (SELECT DISTINCT topic FROM msgs)
SELECT t.topic, d.day, d.minutes, coalesce(l.live_minutes, 0) AS live_minutes,
       coalesce(l.live_minutes, 0) / d.minutes AS share, coalesce(l.live_minutes, 0) / d.minutes >= 0.999 AS met
FROM topics t, days d LEFT JOIN lpd l ON l.topic = t.topic AND l.day = d.day
"""

PARTITION_WATERMARK_LAG_SQL = PARTITION_WATERMARKS_SQL.replace(
    """SELECT batch_start, topic, "partition", to_timestamp(pm) AS part_max, to_timestamp(cm) AS combined,
       to_timestamp(cm - 5) AS watermark
FROM comb""",
    """SELECT batch_start, topic, "partition", pm - cm AS lead_s, pm - cm = 0 AS holding_back
FROM comb WHERE cm IS NOT NULL""",
)
