"""Reference SQL (DuckDB) for the web-feed queries, used by the tests."""

from pageflow.plans.replay_sql import CLASSIFIED_CTE

VALIDATE_AND_ROUTE_SQL = CLASSIFIED_CTE + r"""
SELECT topic, "partition", "offset", reason FROM routed
"""

RULE_DRIVEN_VALIDATION_SQL = VALIDATE_AND_ROUTE_SQL

TUMBLING_WINDOW_SQL = CLASSIFIED_CTE + r"""
SELECT topic, "partition", "offset", to_timestamp("timestamp") AS event_time,
       to_timestamp("timestamp" - "timestamp" % 60) AS window_start,
       to_timestamp("timestamp" - "timestamp" % 60 + 60) AS window_end
FROM routed WHERE reason IS NULL
"""

PAGEVIEWS_PER_POSTCODE_SQL = CLASSIFIED_CTE + r"""
SELECT postcode, to_timestamp("timestamp" - "timestamp" % 60) AS window_start,
       to_timestamp("timestamp" - "timestamp" % 60 + 60) AS window_end, count(*) AS count
FROM routed WHERE reason IS NULL GROUP BY ALL
"""

RENDER_WINDOW_LINE_SQL = CLASSIFIED_CTE + r"""
, c AS (SELECT postcode, "timestamp" - "timestamp" % 60 AS ws, count(*) AS n FROM routed WHERE reason IS NULL GROUP BY ALL)
SELECT postcode, to_timestamp(ws) AS window_start,
       json_object('postcode', postcode,
                   'window_start', strftime(to_timestamp(ws) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ'),
                   'window_end', strftime(to_timestamp(ws + 60) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ'),
                   'count', n)::VARCHAR AS line
FROM c
"""

RAW_ARCHIVE_SQL = CLASSIFIED_CTE + r"""
SELECT topic, "partition", "offset",
       json_object('user_id', user_id, 'postcode', postcode, 'webpage', webpage, 'timestamp', "timestamp")::VARCHAR AS line
FROM msgs
"""

ROLLING_LINE_FILES_SQL = CLASSIFIED_CTE + r"""
SELECT topic, "partition", "offset", strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt,
       hour(received_at AT TIME ZONE 'UTC')::INTEGER AS hour,
       json_object('user_id', user_id, 'postcode', postcode, 'webpage', webpage, 'timestamp', "timestamp")::VARCHAR AS line
FROM msgs
"""

DEDUP_REDELIVERED_OFFSETS_SQL = r"""
SELECT topic, "partition", "offset", any_value(received_at) AS received_at, any_value(user_id) AS user_id,
       any_value(postcode) AS postcode, any_value(webpage) AS webpage, any_value("timestamp") AS "timestamp",
       count(*)::INTEGER AS copies
FROM pageview_events GROUP BY topic, "partition", "offset"
"""

THREE_OUTPUT_REPLAY_SQL = CLASSIFIED_CTE + r"""
SELECT 'raw' AS output, (SELECT count(*) FROM msgs) AS rows
UNION ALL
SELECT 'dlq', (SELECT count(*) FROM routed WHERE reason IS NOT NULL) + (SELECT count(*) FROM classified WHERE class = 'too_late')
UNION ALL
SELECT 'aggregated', (SELECT count(DISTINCT (postcode, ws)) FROM classified WHERE class = 'on_time')
                   + (SELECT count(*) FROM classified WHERE class = 'late_accepted')
"""

EVENT_TIME_SQL = CLASSIFIED_CTE + r"""
SELECT topic, "partition", "offset", received_at, "timestamp", to_timestamp("timestamp") AS event_time
FROM routed WHERE reason IS NULL
"""

REJECT_BLANK_POSTCODE_SQL = CLASSIFIED_CTE + r"""
SELECT topic, "partition", "offset", postcode FROM routed WHERE reason = 'blank_postcode'
"""

REJECT_OLD_TIMESTAMP_SQL = CLASSIFIED_CTE + r"""
SELECT topic, "partition", "offset", "timestamp" FROM msgs WHERE "timestamp" < 1577836800
"""

REJECT_FUTURE_TIMESTAMP_SQL = CLASSIFIED_CTE + r"""
SELECT topic, "partition", "offset", "timestamp" FROM msgs WHERE "timestamp" > 1715126400 + 3600
"""
