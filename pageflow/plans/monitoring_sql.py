"""Reference SQL (DuckDB) for the operational queries, used by the tests."""

_PROGRESS = r"""
WITH p AS (
  SELECT * FROM batch_progress
  QUALIFY row_number() OVER (PARTITION BY run_id, batch_id, stage ORDER BY batch_ts) = 1
)
"""

_OFFSETS = r"""
WITH o AS (
  SELECT *, log_end_offset - committed_offset AS lag FROM offset_samples
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition", sampled_at ORDER BY log_end_offset) = 1
)
"""

_METRICS = r"""
WITH m AS (
  SELECT * FROM metric_samples
  QUALIFY row_number() OVER (PARTITION BY series, instance, sampled_at ORDER BY value) = 1
)
"""

STAGE_THROUGHPUT_SQL = _PROGRESS + r"""
SELECT query_name, stage, time_bucket(INTERVAL 1 MINUTE, batch_ts) AS minute,
       sum(input_rows) / 60.0 AS in_rate, sum(output_rows) / 60.0 AS out_rate
FROM p GROUP BY ALL
"""

COMMIT_HEALTH_SQL = _PROGRESS + r"""
, c AS (
  SELECT run_id, duration_ms, row_number() OVER (PARTITION BY run_id ORDER BY batch_ts DESC, batch_id DESC) AS rn
  FROM p WHERE stage = 'commit' AND duration_ms IS NOT NULL
),
r AS (
  SELECT run_id, any_value(query_name) AS query_name,
         ((epoch_us(max(batch_ts)) - epoch_us(min(batch_ts))) // 1000)::BIGINT AS uptime_ms,
         count(*) FILTER (WHERE stage = 'commit' AND duration_ms IS NOT NULL) AS commits
  FROM p GROUP BY run_id
)
SELECT r.run_id, r.query_name, c.duration_ms AS last_commit_ms,
       CASE WHEN c.duration_ms IS NULL THEN NULL WHEN c.duration_ms < 30000 THEN 'ok'
            WHEN c.duration_ms < 60000 THEN 'warn' ELSE 'critical' END AS band,
       r.uptime_ms, r.commits
FROM r LEFT JOIN c ON c.run_id = r.run_id AND c.rn = 1
"""

CHECKPOINT_SUCCESS_SLO_SQL = _PROGRESS + r"""
, b AS (
  SELECT run_id, batch_id, any_value(query_name) AS query_name,
         max(batch_ts) FILTER (WHERE stage = 'commit') AS cts, max(duration_ms) FILTER (WHERE stage = 'commit') AS cms,
         count(*) FILTER (WHERE stage = 'commit') AS nc,
         max(batch_ts) FILTER (WHERE stage = 'window') AS wts, count(*) FILTER (WHERE stage = 'window') AS nw
  FROM p GROUP BY ALL
),
a AS (
  SELECT query_name, CASE WHEN nc > 0 THEN cts ELSE wts END AS ts,
         coalesce(nc > 0 AND cms <= 60000, false) AS good
  FROM b WHERE nc > 0 OR nw > 0
)
SELECT query_name, time_bucket(INTERVAL 1 HOUR, ts) AS hour, count(*) AS attempts,
       count(*) FILTER (WHERE good) AS good,
       (count(*) FILTER (WHERE good)) / count(*) AS share,
       (count(*) FILTER (WHERE good)) = count(*) AS met
FROM a GROUP BY ALL
"""

JOB_RESTART_LOG_SQL = _PROGRESS + r"""
, r AS (
  SELECT run_id, any_value(query_name) AS query_name, min(batch_ts) AS first_ts, max(batch_ts) AS last_ts,
         min(batch_id) AS min_batch, max(batch_id) AS max_batch
  FROM p GROUP BY run_id
),
o AS (
  SELECT *, lag(run_id) OVER w AS prev_run, lag(last_ts) OVER w AS prev_last, lag(max_batch) OVER w AS prev_max
  FROM r WINDOW w AS (PARTITION BY query_name ORDER BY first_ts, run_id)
)
SELECT run_id, query_name, prev_run AS prev_run_id,
       (epoch_us(first_ts) - epoch_us(prev_last)) / 1e6 AS gap_s,
       CASE WHEN EXISTS (SELECT 1 FROM p WHERE p.run_id = o.prev_run AND p.batch_id = o.min_batch) THEN min_batch END AS repeated_batch,
       NOT EXISTS (SELECT 1 FROM p WHERE p.run_id = o.prev_run AND p.batch_id = o.prev_max AND p.stage = 'commit') AS uncommitted
FROM o WHERE prev_run IS NOT NULL
"""

CONSUMER_LAG_SQL = _OFFSETS + r"""
SELECT group_id, topic, sampled_at, max(lag) AS max_lag FROM o WHERE lag IS NOT NULL GROUP BY ALL
"""

CONSUMER_LAG_ALERT_SQL = _OFFSETS + r"""
, f AS (
  SELECT *, coalesce(lag > 10, false) AS breach,
         sum(CASE WHEN coalesce(lag > 10, false) THEN 0 ELSE 1 END) OVER (
           PARTITION BY group_id, topic, "partition" ORDER BY sampled_at ROWS UNBOUNDED PRECEDING) AS run
  FROM o
),
runs AS (
  SELECT group_id, topic, "partition", run, min(sampled_at) AS started_at, max(sampled_at) AS last_at, max(lag) AS peak_lag
  FROM f WHERE breach GROUP BY ALL
),
ends AS (SELECT group_id, topic, "partition", run - 1 AS run, sampled_at AS resolved_at FROM f WHERE NOT breach)
SELECT r.group_id, r.topic, r."partition", r.started_at, r.started_at + INTERVAL 10 SECOND AS fired_at,
       e.resolved_at, r.peak_lag
FROM runs r LEFT JOIN ends e USING (group_id, topic, "partition", run)
WHERE r.last_at >= r.started_at + INTERVAL 10 SECOND
"""

LAG_RECOVERY_TIME_SQL = _OFFSETS + r"""
, g AS (SELECT group_id, topic, sampled_at, max(lag) AS ml FROM o WHERE lag IS NOT NULL GROUP BY ALL),
f AS (
  SELECT *, ml > 10 AS breach,
         sum(CASE WHEN ml > 10 THEN 0 ELSE 1 END) OVER (PARTITION BY group_id, topic ORDER BY sampled_at ROWS UNBOUNDED PRECEDING) AS run
  FROM g
),
runs AS (SELECT group_id, topic, run, min(sampled_at) AS started_at FROM f WHERE breach GROUP BY ALL),
ends AS (SELECT group_id, topic, run - 1 AS run, sampled_at AS resolved_at FROM f WHERE NOT breach)
SELECT r.group_id, r.topic, r.started_at, (epoch_us(e.resolved_at) - epoch_us(r.started_at)) / 1e6 AS recovery_s,
       (epoch_us(e.resolved_at) - epoch_us(r.started_at)) / 1e6 <= 60 AS within_target
FROM runs r LEFT JOIN ends e USING (group_id, topic, run)
"""

METRIC_SUMMARY_SQL = _METRICS + r"""
, w AS (SELECT * FROM m WHERE sampled_at > (SELECT max(sampled_at) FROM m) - INTERVAL 30 MINUTE),
u AS (SELECT * FROM w WHERE value IS NOT NULL AND NOT isnan(value))
SELECT k.series, k.instance, (SELECT arg_max(value, sampled_at) FROM u WHERE u.series = k.series AND u.instance = k.instance) AS last,
       (SELECT avg(value) FROM u WHERE u.series = k.series AND u.instance = k.instance) AS mean,
       (SELECT max(value) FROM u WHERE u.series = k.series AND u.instance = k.instance) AS max,
       (SELECT min(value) FROM u WHERE u.series = k.series AND u.instance = k.instance) AS min
FROM (SELECT DISTINCT series, instance FROM w) k
"""

COUNTER_INCREASE_WITH_RESETS_SQL = _METRICS + r"""
, u AS (SELECT instance, sampled_at, value FROM m WHERE series = 'dlq_routed_total' AND value IS NOT NULL AND NOT isnan(value)),
s AS (SELECT *, lag(value) OVER (PARTITION BY instance ORDER BY sampled_at) AS prev FROM u)
SELECT instance, time_bucket(INTERVAL 5 MINUTE, sampled_at) AS window_start,
       sum(CASE WHEN value >= prev THEN value - prev ELSE value END) AS increase,
       sum(CASE WHEN value >= prev THEN value - prev ELSE value END) > 10 AS alert
FROM s WHERE prev IS NOT NULL GROUP BY ALL
"""

BACKPRESSURE_SCALING_SIGNAL_SQL = _OFFSETS + r"""
, m AS (
  SELECT * FROM metric_samples
  QUALIFY row_number() OVER (PARTITION BY series, instance, sampled_at ORDER BY value) = 1
),
rates AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, sampled_at) AS minute,
         avg(value) FILTER (WHERE series = 'job_records_in_rate') AS in_rate,
         avg(value) FILTER (WHERE series = 'job_records_out_rate') AS out_rate
  FROM m WHERE series IN ('job_records_in_rate', 'job_records_out_rate') AND value IS NOT NULL AND NOT isnan(value)
  GROUP BY ALL
),
cl AS (SELECT sampled_at, max(lag) AS ml FROM o WHERE lag IS NOT NULL AND group_id = 'pv-window-counter' GROUP BY group_id, topic, sampled_at),
lags AS (SELECT time_bucket(INTERVAL 1 MINUTE, sampled_at) AS minute, max(ml) AS max_lag FROM cl GROUP BY ALL),
pm AS (SELECT coalesce(r.minute, l.minute) AS minute, r.in_rate, r.out_rate, l.max_lag FROM rates r FULL JOIN lags l USING (minute))
SELECT minute, in_rate, out_rate, max_lag,
       coalesce(max_lag > 10, false)
       AND coalesce((SELECT max_lag > 10 FROM lags x WHERE x.minute = pm.minute - INTERVAL 1 MINUTE), false)
       AND coalesce((SELECT max_lag > 10 FROM lags x WHERE x.minute = pm.minute - INTERVAL 2 MINUTE), false) AS scale_out
FROM pm
"""
