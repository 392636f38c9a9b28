-- Pairs whose ip's running mean display-to-click gap is below one second.
WITH ev AS (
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
FROM r WHERE (gap_sum::FLOAT / pairs::FLOAT)::FLOAT::DOUBLE < 1.0
