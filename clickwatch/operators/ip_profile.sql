-- One row of behaviour per ip: events, clicks, displays, CTR and delay statistics.
WITH life AS (
  SELECT ip, count(*)::BIGINT AS events,
         count_if(event_type IS NOT DISTINCT FROM 'click')::BIGINT AS clicks,
         count_if(event_type IS NOT DISTINCT FROM 'display')::BIGINT AS displays
  FROM event_log WHERE ip IS NOT NULL GROUP BY ip
), r AS (
  SELECT ip, impression_id, ts_sec,
         row_number() OVER (PARTITION BY ip, impression_id ORDER BY ts_sec) AS rn
  FROM event_log WHERE ip IS NOT NULL AND impression_id IS NOT NULL AND ts_sec IS NOT NULL
), d AS (
  SELECT ip, max(ts_sec) - min(ts_sec) AS delay_sec
  FROM r WHERE rn <= 2 GROUP BY ip, impression_id HAVING count(*) = 2
), s AS (
  SELECT ip, count(*)::BIGINT AS delay_pairs, min(delay_sec)::BIGINT AS min_delay,
         max(delay_sec)::BIGINT AS max_delay, avg(delay_sec)::DOUBLE AS mean_delay FROM d GROUP BY ip
)
SELECT life.ip, events, clicks, displays,
       CASE WHEN displays <> 0 THEN clicks::DOUBLE / displays END AS ctr,
       coalesce(delay_pairs, 0)::BIGINT AS delay_pairs, min_delay, max_delay, mean_delay
FROM life LEFT JOIN s ON life.ip = s.ip
