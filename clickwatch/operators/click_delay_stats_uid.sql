-- Min, max and mean time before an impression's second row, per uid.
WITH r AS (
  SELECT uid, impression_id, ts_sec,
         row_number() OVER (PARTITION BY uid, impression_id ORDER BY ts_sec) AS rn
  FROM event_log WHERE uid IS NOT NULL AND impression_id IS NOT NULL AND ts_sec IS NOT NULL
), d AS (
  SELECT uid, impression_id, max(ts_sec) - min(ts_sec) AS delay_sec
  FROM r WHERE rn <= 2 GROUP BY uid, impression_id HAVING count(*) = 2
)
SELECT uid, min(delay_sec)::BIGINT AS min_delay, max(delay_sec)::BIGINT AS max_delay,
       avg(delay_sec)::DOUBLE AS mean_delay FROM d GROUP BY uid
