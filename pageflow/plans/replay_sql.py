"""Reference SQL (DuckDB) for the replay queries, used by the tests.

Each statement recomputes a replay output with a plain ordered window over
the whole table: simple to read, single-machine, and independent of the
Spark plan it checks. Tables are registered as views under their names.
"""

# Distinct messages, validation, windows, high-water mark and lateness class.
CLASSIFIED_CTE = r"""
WITH msgs AS (
  SELECT * FROM pageview_events
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY received_at) = 1
),
routed AS (
  SELECT *, CASE
    WHEN postcode IS NULL OR regexp_full_match(postcode,
      '[ \t\n\x{0B}\f\r\x{1C}-\x{1F}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')
      THEN 'blank_postcode'
    WHEN "timestamp" IS NULL THEN 'missing_timestamp'
    WHEN "timestamp" < 1577836800 THEN 'old_timestamp'
    WHEN "timestamp" > 1715126400 + 3600 THEN 'future_timestamp'
  END AS reason
  FROM msgs
),
valid AS (
  SELECT *,
    "timestamp" - ("timestamp" % 60) AS ws,
    "timestamp" - ("timestamp" % 60) + 60 AS we,
    max("timestamp") OVER (ORDER BY received_at, "partition", "offset", topic
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM routed WHERE reason IS NULL
),
classified AS (
  SELECT *, CASE WHEN m IS NULL OR m < we + 5 THEN 'on_time'
                 WHEN m < we + 35 THEN 'late_accepted'
                 ELSE 'too_late' END AS class
  FROM valid
)
"""

PAGEVIEW_WINDOW_REPLAY_SQL = CLASSIFIED_CTE + r"""
SELECT postcode, to_timestamp(ws) AS window_start, to_timestamp(we) AS window_end, count(*) AS count
FROM classified WHERE class <> 'too_late'
GROUP BY postcode, ws, we
"""

LATENESS_CLASSES_SQL = CLASSIFIED_CTE + r"""
SELECT topic, "partition", "offset", to_timestamp(ws) AS window_start, to_timestamp(m) AS high_water, class
FROM classified
"""

TOO_LATE_EVENTS_SQL = CLASSIFIED_CTE + r"""
SELECT topic, "partition", "offset", postcode, to_timestamp(ws) AS window_start, to_timestamp(m) AS high_water
FROM classified WHERE class = 'too_late'
"""

LATE_CORRECTIONS_SQL = CLASSIFIED_CTE + r"""
, ontime AS (SELECT postcode, ws, count(*) AS c FROM classified WHERE class = 'on_time' GROUP BY ALL)
SELECT l.topic, l."partition", l."offset", l.postcode, to_timestamp(l.ws) AS window_start,
       coalesce(o.c, 0) + row_number() OVER (PARTITION BY l.postcode, l.ws
           ORDER BY l.received_at, l."partition", l."offset", l.topic) AS count
FROM classified l LEFT JOIN ontime o ON o.postcode = l.postcode AND o.ws = l.ws
WHERE l.class = 'late_accepted'
"""

AGGREGATE_SINK_SQL = CLASSIFIED_CTE + r"""
, parts AS (
  SELECT postcode, ws, we, count(*) FILTER (WHERE class = 'on_time') AS c,
         count(*) FILTER (WHERE class = 'late_accepted') AS l
  FROM classified GROUP BY ALL
),
seqs AS (
  SELECT postcode, ws, we, 1 AS seq, c AS count FROM parts WHERE c > 0
  UNION ALL
  SELECT p.postcode, p.ws, p.we, k + (CASE WHEN c > 0 THEN 1 ELSE 0 END) AS seq, c + k AS count
  FROM parts p, range(1, l + 1) AS r(k)
)
SELECT postcode, to_timestamp(ws) AS window_start, seq::INTEGER AS seq, count,
       json_object('postcode', postcode,
                   'window_start', strftime(to_timestamp(ws) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ'),
                   'window_end', strftime(to_timestamp(we) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ'),
                   'count', count)::VARCHAR AS line
FROM seqs
"""

ON_TIME_EMISSION_SQL = CLASSIFIED_CTE + r"""
, fin AS (SELECT max("timestamp") AS mf FROM classified)
SELECT postcode, to_timestamp(ws) AS window_start, count(*) AS count,
       bool_or((SELECT mf FROM fin) >= we + 5) AS closed_by_watermark
FROM classified WHERE class = 'on_time' GROUP BY postcode, ws
"""

END_OF_INPUT_FLUSH_SQL = CLASSIFIED_CTE + r"""
, fin AS (SELECT max("timestamp") AS mf FROM classified)
SELECT postcode, to_timestamp(ws) AS window_start, count(*) AS count
FROM classified WHERE class = 'on_time' AND (SELECT mf FROM fin) < we + 5
GROUP BY postcode, ws
"""

FLOW_RECONCILIATION_SQL = CLASSIFIED_CTE + r"""
, outcomes AS (
  SELECT r.received_at, r.reason, c.class FROM routed r
  LEFT JOIN classified c USING (topic, "partition", "offset")
)
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour, count(*) AS ingested,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE class = 'too_late') AS too_late,
       count(*) FILTER (WHERE class IN ('on_time', 'late_accepted')) AS counted,
       true AS balanced
FROM outcomes GROUP BY ALL
"""

REJECT_REASON_COUNTS_SQL = CLASSIFIED_CTE + r"""
, dead AS (
  SELECT received_at, user_id, reason FROM routed WHERE reason IS NOT NULL
  UNION ALL
  SELECT received_at, user_id, 'too_late' FROM classified WHERE class = 'too_late'
)
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour, reason, count(*) AS rows,
       count(DISTINCT user_id) AS users
FROM dead GROUP BY ALL
"""

LATE_DATA_REPORT_SQL = CLASSIFIED_CTE + r"""
SELECT topic, "partition", time_bucket(INTERVAL 1 HOUR, received_at) AS hour,
       count(*) FILTER (WHERE class = 'on_time') AS on_time,
       count(*) FILTER (WHERE class = 'late_accepted') AS late_accepted,
       count(*) FILTER (WHERE class = 'too_late') AS too_late,
       max(epoch_us(received_at) / 1e6 - "timestamp") AS max_delay_s
FROM classified GROUP BY ALL
"""

HOURLY_POSTCODE_ROLLUP_SQL = CLASSIFIED_CTE + r"""
, counts AS (SELECT postcode, ws, count(*) AS n FROM classified WHERE class <> 'too_late' GROUP BY ALL)
SELECT postcode, to_timestamp(ws - (ws % 3600)) AS hour, sum(n)::BIGINT AS count, count(*) AS windows
FROM counts GROUP BY ALL
"""

OPEN_WINDOW_STATE_SQL = CLASSIFIED_CTE + r"""
, upto AS (SELECT * FROM classified WHERE received_at <= TIMESTAMPTZ '2024-05-07 12:00:00+00'),
mark AS (SELECT max("timestamp") AS mk FROM upto)
SELECT postcode, to_timestamp(ws) AS window_start, count(*) AS count
FROM upto WHERE class <> 'too_late' AND (SELECT mk FROM mark) < we + 35
GROUP BY postcode, ws
"""

RESULT_FRESHNESS_SQL = CLASSIFIED_CTE + r"""
, windows AS (SELECT DISTINCT postcode, ws, we FROM classified WHERE class = 'on_time'),
first_emit AS (
  SELECT w.postcode, w.ws, w.we,
         (SELECT min(received_at) FROM classified c WHERE c.m >= w.we + 5) AS emit_at
  FROM windows w
)
SELECT postcode, to_timestamp(ws) AS window_start,
       (epoch_us(emit_at) - we * 1000000) / 1e6 AS delay_s,
       (epoch_us(emit_at) - we * 1000000) / 1e6 <= 120 AS met
FROM first_emit WHERE emit_at IS NOT NULL
"""

DEAD_LETTER_SINK_SQL = CLASSIFIED_CTE + r"""
SELECT topic, "partition", "offset", reason,
       json_object('user_id', user_id, 'postcode', postcode, 'webpage', webpage, 'timestamp', "timestamp")::VARCHAR AS line
FROM routed WHERE reason IS NOT NULL
UNION ALL
SELECT topic, "partition", "offset", 'too_late',
       '[LATE] ' || json_object('user_id', user_id, 'postcode', postcode, 'webpage', webpage, 'timestamp', "timestamp")::VARCHAR
FROM classified WHERE class = 'too_late'
"""

DLQ_RATIO_SLO_SQL = CLASSIFIED_CTE + r"""
, o AS (
  SELECT r.received_at, r.reason IS NOT NULL OR c.class = 'too_late' AS dead
  FROM routed r LEFT JOIN classified c USING (topic, "partition", "offset")
),
b AS (SELECT epoch_us(min(received_at)) // 60000000 AS lo, epoch_us(max(received_at)) // 60000000 AS hi FROM o),
per AS (SELECT epoch_us(received_at) // 60000000 AS m, count(*) AS n_in, count(*) FILTER (WHERE dead) AS n_dead FROM o GROUP BY ALL),
spine AS (SELECT r.m FROM b, range(b.lo, b.hi + 1) AS r(m)),
d AS (SELECT s.m, coalesce(p.n_in, 0) AS n_in, coalesce(p.n_dead, 0) AS n_dead FROM spine s LEFT JOIN per p USING (m)),
w AS (
  SELECT m, sum(n_in) OVER (ORDER BY m ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)::BIGINT AS ingested,
         sum(n_dead) OVER (ORDER BY m ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)::BIGINT AS dead
  FROM d
)
SELECT to_timestamp(m * 60) AS minute, ingested, dead,
       CASE WHEN ingested = 0 THEN NULL ELSE dead / ingested END AS ratio,
       CASE WHEN ingested = 0 THEN NULL ELSE dead / ingested < 0.001 END AS met
FROM w
"""

WATERMARK_DELAY_TUNING_SQL = CLASSIFIED_CTE + r"""
, d AS (SELECT range AS d FROM range(0, 601)),
tl AS (
  SELECT c.topic, d.d, count(*) FILTER (WHERE c.m >= c.we + d.d + 30) AS too_late
  FROM classified c, d GROUP BY ALL
),
v AS (SELECT topic, count(*) AS valid FROM classified GROUP BY ALL),
best AS (
  SELECT tl.topic, min(d) FILTER (WHERE too_late <= 0.001 * v.valid) AS best
  FROM tl JOIN v USING (topic) GROUP BY ALL
)
SELECT b.topic, b.best::INTEGER AS best_delay_s,
       (SELECT too_late FROM tl WHERE tl.topic = b.topic AND tl.d = b.best) AS too_late,
       (SELECT too_late FROM tl WHERE tl.topic = b.topic AND tl.d = 5) AS too_late_default
FROM best b
"""

LATE_ROW_SHARE_PER_POSTCODE_SQL = CLASSIFIED_CTE + r"""
SELECT postcode, count(*) AS valid, count(*) FILTER (WHERE class = 'late_accepted') AS late_accepted,
       count(*) FILTER (WHERE class = 'too_late') AS too_late,
       (count(*) FILTER (WHERE class = 'too_late')) / count(*) AS too_late_share
FROM classified GROUP BY postcode
"""
