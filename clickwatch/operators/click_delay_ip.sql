-- First and second smallest time per (ip, impression) with at least two rows.
WITH r AS (
  SELECT ip, impression_id, ts_sec,
         row_number() OVER (PARTITION BY ip, impression_id ORDER BY ts_sec) AS rn
  FROM event_log WHERE ip IS NOT NULL AND impression_id IS NOT NULL AND ts_sec IS NOT NULL
)
SELECT ip, impression_id, min(ts_sec) FILTER (WHERE rn = 1) AS first_ts,
       min(ts_sec) FILTER (WHERE rn = 2) AS second_ts,
       (min(ts_sec) FILTER (WHERE rn = 2) - min(ts_sec) FILTER (WHERE rn = 1))::BIGINT AS delay_sec
FROM r WHERE rn <= 2 GROUP BY ip, impression_id HAVING count(*) = 2
