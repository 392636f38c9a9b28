-- One row per alert key with the latest copy (ties: greatest line) and the number of copies.
SELECT rule, alert_key, window_start, window_end, impression_id, metric, clicks, line, bucket, written_at, copies
FROM (
  SELECT *, row_number() OVER (PARTITION BY rule, alert_key, window_start, impression_id
                               ORDER BY written_at DESC, line DESC) AS rn,
         count(*) OVER (PARTITION BY rule, alert_key, window_start, impression_id)::BIGINT AS copies
  FROM alert_archive)
WHERE rn = 1
