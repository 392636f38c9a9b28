-- High-CTR alerts per uid: 60/30 s windows, ctr > 0.2, clicks > 3, clicks < displays.
WITH ev AS (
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
SELECT *, 'Fraudulent UID' AS label FROM m WHERE ctr > 0.2 AND clicks > 3 AND clicks < displays
