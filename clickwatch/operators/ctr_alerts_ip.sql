-- High-CTR alerts per ip: 300/60 s windows, ctr > 0.2, clicks > 3, clicks < displays.
WITH ev AS (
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
SELECT *, 'Fraudulent IP' AS label FROM m WHERE ctr > 0.2 AND clicks > 3 AND clicks < displays
