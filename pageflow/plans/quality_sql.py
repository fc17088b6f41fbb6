"""Reference SQL (DuckDB) for the data-quality reports, used by the tests."""

from pageflow.plans.replay_sql import CLASSIFIED_CTE

PRODUCER_DUPLICATE_DETECTION_SQL = CLASSIFIED_CTE + r"""
, l AS (
  SELECT topic, "partition", "offset", received_at, user_id, postcode, webpage, "timestamp",
         lag(received_at) OVER w AS prev
  FROM msgs WINDOW w AS (PARTITION BY topic, "partition", user_id, postcode, webpage, "timestamp" ORDER BY "offset")
),
f AS (SELECT *, prev IS NOT NULL AND epoch_us(received_at) - epoch_us(prev) <= 1000000 AS dup FROM l),
c AS (
  SELECT *, max(CASE WHEN NOT dup THEN "offset" END) OVER (
      PARTITION BY topic, "partition", user_id, postcode, webpage, "timestamp" ORDER BY "offset"
      ROWS UNBOUNDED PRECEDING) AS original_offset
  FROM f
)
SELECT topic, "partition", "offset", original_offset FROM c WHERE dup
"""

PARTITION_KEY_AFFINITY_SQL = CLASSIFIED_CTE + r"""
SELECT topic, postcode, list(DISTINCT "partition" ORDER BY "partition") AS partitions, count(*) AS rows
FROM msgs WHERE postcode IS NOT NULL GROUP BY ALL HAVING count(DISTINCT "partition") >= 2
"""

PARTITION_SKEW_REPORT_SQL = r"""
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset" FROM pageview_events
  UNION ALL
  SELECT DISTINCT topic, "partition", "offset" FROM pageview_messages
),
c AS (SELECT topic, "partition", count(*) AS rows FROM m GROUP BY ALL)
SELECT topic, "partition", rows, rows / avg(rows) OVER (PARTITION BY topic) AS ratio FROM c
"""

POSTCODE_VARIANT_REPORT_SQL = CLASSIFIED_CTE + r"""
, v AS (
  SELECT postcode, upper(regexp_replace(postcode,
      '[ \t\n\x{0B}\f\r\x{1C}-\x{1F}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}\x{A0}]', '', 'g')) AS form
  FROM routed WHERE reason IS NULL
)
SELECT form, list(DISTINCT postcode ORDER BY postcode) AS variants, count(*) AS rows
FROM v GROUP BY form HAVING count(DISTINCT postcode) >= 2
"""

HOT_KEY_SHARE_SQL = CLASSIFIED_CTE + r"""
, c AS (
  SELECT to_timestamp((epoch_us(received_at) // 3600000000) * 3600) AS hour, postcode, count(*) AS rows
  FROM routed WHERE reason IS NULL GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY rows DESC, postcode) AS rank,
         sum(rows) OVER (PARTITION BY hour) AS total
  FROM c
)
SELECT hour, rank::INTEGER AS rank, postcode, rows, rows / total AS share FROM r WHERE rank <= 5
"""
