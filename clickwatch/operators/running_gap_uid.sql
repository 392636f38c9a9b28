-- Running gap sum, pair count and single-precision mean per uid over impression pairs.
WITH ev AS (
  SELECT impression_id, ts_sec, line_no, uid FROM event_log
  WHERE impression_id IS NOT NULL AND ts_sec IS NOT NULL
), w AS (
  SELECT *, ts_sec - (((ts_sec % 30) + 30) % 30) - 30 * i AS window_start FROM ev, range(0, 2) AS t(i)
), g AS (
  SELECT impression_id, window_start, count(*) AS n, max(ts_sec) - min(ts_sec) AS gap_sec,
         arg_min({'k': uid}, (ts_sec, line_no)).k AS uid
  FROM w GROUP BY impression_id, window_start
), r AS (
  SELECT uid, window_start, impression_id, gap_sec::BIGINT AS gap_sec,
         sum(gap_sec) OVER (PARTITION BY uid ORDER BY window_start, impression_id ROWS UNBOUNDED PRECEDING)::BIGINT AS gap_sum,
         count(*) OVER (PARTITION BY uid ORDER BY window_start, impression_id ROWS UNBOUNDED PRECEDING)::BIGINT AS pairs
  FROM g WHERE n = 2 AND uid IS NOT NULL
)
SELECT *, (gap_sum::FLOAT / pairs::FLOAT)::FLOAT::DOUBLE AS mean_gap FROM r
