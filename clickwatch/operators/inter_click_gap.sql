-- Mean consecutive click gap per uid in 60/30 s windows with at least two clicks.
WITH ev AS (
  SELECT uid, ts_sec FROM event_log
  WHERE uid IS NOT NULL AND ts_sec IS NOT NULL AND event_type IS NOT DISTINCT FROM 'click'
), w AS (
  SELECT *, ts_sec - (((ts_sec % 30) + 30) % 30) - 30 * i AS window_start FROM ev, range(0, 2) AS t(i)
)
SELECT uid, window_start, window_start + 60 AS window_end, count(*)::BIGINT AS clicks,
       (max(ts_sec) - min(ts_sec))::DOUBLE / (count(*) - 1)::DOUBLE AS mean_gap
FROM w GROUP BY uid, window_start HAVING count(*) >= 2
