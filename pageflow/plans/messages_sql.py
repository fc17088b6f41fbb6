"""Reference SQL (DuckDB) for the app-topic queries that need no decoding."""

TOPIC_SCAN_SQL = r"""
SELECT topic, "partition", "offset", "timestamp" AS broker_time,
       CASE WHEN "key" IS NULL THEN NULL ELSE decode("key") END AS key_text,
       octet_length(value)::INTEGER AS value_bytes
FROM pageview_messages
"""

TOPIC_TRAFFIC_SQL = r"""
WITH m AS (
  SELECT topic, "partition", time_bucket(INTERVAL 1 MINUTE, "timestamp") AS minute,
         count(*) / 60.0 AS messages_per_s, sum(coalesce(octet_length(value), 0)) / 60.0 AS bytes_per_s,
         max("offset") AS mo
  FROM pageview_messages GROUP BY ALL
)
SELECT topic, "partition", minute, messages_per_s, bytes_per_s,
       max(mo) OVER (PARTITION BY topic, "partition" ORDER BY minute) + 1 AS end_offset
FROM m
"""

RESUME_FROM_OFFSETS_SQL = r"""
WITH s AS (
  SELECT topic, "partition", max(committed_offset) AS start FROM offset_samples
  WHERE group_id = 'pv-window-counter' AND committed_offset IS NOT NULL GROUP BY ALL
)
SELECT m.topic, m."partition", m."offset" FROM pageview_messages m
LEFT JOIN s USING (topic, "partition")
WHERE s.start IS NULL OR m."offset" >= s.start
"""
