-- The alert archive after upserting this run's batch alerts; one row per alert key.
WITH a AS (
SELECT 'ctr_uid' AS rule, uid AS alert_key, window_start, window_end, NULL::VARCHAR AS impression_id, ctr AS metric, clicks::BIGINT AS clicks FROM (WITH ev AS (
  SELECT uid, ts_sec, (event_type IS NOT DISTINCT FROM 'click') AS is_click
  FROM event_log WHERE uid IS NOT NULL AND ts_sec IS NOT NULL
), w AS (
  SELECT uid, is_click, ts_sec - (((ts_sec % 30) + 30) % 30) - 30 * i AS window_start
  FROM ev, range(0, 2) AS t(i)
), m AS (
  SELECT uid, window_start, window_start + 60 AS window_end,
         count_if(is_click)::BIGINT AS clicks, count_if(NOT is_click)::BIGINT AS displays,
         CASE WHEN count_if(NOT is_click) > 0
              THEN (count_if(is_click)::FLOAT / count_if(NOT is_click)::FLOAT)::FLOAT::DOUBLE ELSE 0.0 END AS ctr
  FROM w GROUP BY uid, window_start
)
SELECT *, 'Fraudulent UID' AS label FROM m WHERE ctr > 0.2 AND clicks > 3 AND clicks < displays)
UNION ALL
SELECT 'ctr_ip' AS rule, ip AS alert_key, window_start, window_end, NULL::VARCHAR AS impression_id, ctr AS metric, clicks::BIGINT AS clicks FROM (WITH ev AS (
  SELECT ip, ts_sec, (event_type IS NOT DISTINCT FROM 'click') AS is_click
  FROM event_log WHERE ip IS NOT NULL AND ts_sec IS NOT NULL
), w AS (
  SELECT ip, is_click, ts_sec - (((ts_sec % 60) + 60) % 60) - 60 * i AS window_start
  FROM ev, range(0, 5) AS t(i)
), m AS (
  SELECT ip, window_start, window_start + 300 AS window_end,
         count_if(is_click)::BIGINT AS clicks, count_if(NOT is_click)::BIGINT AS displays,
         CASE WHEN count_if(NOT is_click) > 0
              THEN (count_if(is_click)::FLOAT / count_if(NOT is_click)::FLOAT)::FLOAT::DOUBLE ELSE 0.0 END AS ctr
  FROM w GROUP BY ip, window_start
)
SELECT *, 'Fraudulent IP' AS label FROM m WHERE ctr > 0.2 AND clicks > 3 AND clicks < displays)
UNION ALL
SELECT 'fast_click_uid' AS rule, uid AS alert_key, window_start, window_end, impression_id, mean_gap AS metric, NULL::BIGINT AS clicks FROM (WITH ev AS (
  SELECT impression_id, ts_sec, line_no, uid FROM event_log
  WHERE impression_id IS NOT NULL AND ts_sec IS NOT NULL
), w AS (
  SELECT *, ts_sec - (((ts_sec % 30) + 30) % 30) - 30 * i AS window_start FROM ev, range(0, 2) AS t(i)
), g AS (
  SELECT impression_id, window_start, count(*) AS n, max(ts_sec) - min(ts_sec) AS gap_sec,
         arg_min({'k': uid}, (ts_sec, line_no)).k AS uid
  FROM w GROUP BY impression_id, window_start
), r AS (
  SELECT uid, window_start, impression_id,
         sum(gap_sec) OVER (PARTITION BY uid ORDER BY window_start, impression_id ROWS UNBOUNDED PRECEDING) AS gap_sum,
         count(*) OVER (PARTITION BY uid ORDER BY window_start, impression_id ROWS UNBOUNDED PRECEDING) AS pairs
  FROM g WHERE n = 2 AND uid IS NOT NULL
)
SELECT uid, window_start, window_start + 60 AS window_end, impression_id,
       (gap_sum::FLOAT / pairs::FLOAT)::FLOAT::DOUBLE AS mean_gap,
       'Fraudulent uid (Timestamp between click and display)' AS label
FROM r WHERE (gap_sum::FLOAT / pairs::FLOAT)::FLOAT::DOUBLE < 1.0)
UNION ALL
SELECT 'fast_click_ip' AS rule, ip AS alert_key, window_start, window_end, impression_id, mean_gap AS metric, NULL::BIGINT AS clicks FROM (WITH ev AS (
  SELECT impression_id, ts_sec, line_no, ip FROM event_log
  WHERE impression_id IS NOT NULL AND ts_sec IS NOT NULL
), w AS (
  SELECT *, ts_sec - (((ts_sec % 30) + 30) % 30) - 30 * i AS window_start FROM ev, range(0, 2) AS t(i)
), g AS (
  SELECT impression_id, window_start, count(*) AS n, max(ts_sec) - min(ts_sec) AS gap_sec,
         arg_min({'k': ip}, (ts_sec, line_no)).k AS ip
  FROM w GROUP BY impression_id, window_start
), r AS (
  SELECT ip, window_start, impression_id,
         sum(gap_sec) OVER (PARTITION BY ip ORDER BY window_start, impression_id ROWS UNBOUNDED PRECEDING) AS gap_sum,
         count(*) OVER (PARTITION BY ip ORDER BY window_start, impression_id ROWS UNBOUNDED PRECEDING) AS pairs
  FROM g WHERE n = 2 AND ip IS NOT NULL
)
SELECT ip, window_start, window_start + 60 AS window_end, impression_id,
       (gap_sum::FLOAT / pairs::FLOAT)::FLOAT::DOUBLE AS mean_gap,
       'Fraudulent ip (Timestamp between click and display)' AS label
FROM r WHERE (gap_sum::FLOAT / pairs::FLOAT)::FLOAT::DOUBLE < 1.0)
), run AS (
  SELECT rule, alert_key, window_start, window_end, impression_id, metric, clicks,
         CASE rule
    WHEN 'ctr_uid' THEN '(Fraudulent UID,' || alert_key || ',CTR,' || metric::VARCHAR || ',NB_clicks,' || clicks::VARCHAR || ')'
    WHEN 'ctr_ip' THEN '(Fraudulent IP,' || alert_key || ',CTR,' || metric::VARCHAR || ',NB_clicks,' || clicks::VARCHAR || ')'
    WHEN 'fast_click_uid' THEN '(Fraudulent uid (Timestamp between click and display),' || alert_key || ',Mean Time between click and display,' || metric::VARCHAR || ')'
    WHEN 'fast_click_ip' THEN '(Fraudulent ip (Timestamp between click and display),' || alert_key || ',Mean Time between click and display,' || metric::VARCHAR || ')'
  END AS line,
         strftime(to_timestamp(window_end) AT TIME ZONE 'UTC', '%Y-%m-%d--%H') AS bucket
  FROM a
), arc AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY rule, alert_key, window_start, impression_id
                                 ORDER BY written_at DESC, line DESC) AS rn
    FROM alert_archive) WHERE rn = 1
)
SELECT coalesce(run.rule, arc.rule) AS rule, coalesce(run.alert_key, arc.alert_key) AS alert_key,
       coalesce(run.window_start, arc.window_start) AS window_start,
       CASE WHEN run.rule IS NOT NULL THEN run.impression_id ELSE arc.impression_id END AS impression_id,
       CASE WHEN run.rule IS NOT NULL THEN run.window_end ELSE arc.window_end END AS window_end,
       CASE WHEN run.rule IS NOT NULL THEN run.metric ELSE arc.metric END AS metric,
       CASE WHEN run.rule IS NOT NULL THEN run.clicks ELSE arc.clicks END AS clicks,
       CASE WHEN run.rule IS NOT NULL THEN run.line ELSE arc.line END AS line,
       CASE WHEN run.rule IS NOT NULL THEN run.bucket ELSE arc.bucket END AS bucket,
       CASE WHEN run.rule IS NOT NULL AND arc.rule IS NOT NULL THEN 'both'
            WHEN run.rule IS NOT NULL THEN 'run' ELSE 'archive' END AS origin
FROM run FULL OUTER JOIN arc
  ON run.rule = arc.rule AND run.alert_key = arc.alert_key AND run.window_start = arc.window_start
 AND run.impression_id IS NOT DISTINCT FROM arc.impression_id
