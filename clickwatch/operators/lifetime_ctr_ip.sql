-- Lifetime exact clicks, exact displays and their ratio per ip.
SELECT ip, clicks, displays, CASE WHEN displays <> 0 THEN clicks::DOUBLE / displays END AS ctr FROM (
  SELECT ip, count_if(event_type IS NOT DISTINCT FROM 'click')::BIGINT AS clicks,
         count_if(event_type IS NOT DISTINCT FROM 'display')::BIGINT AS displays
  FROM event_log WHERE ip IS NOT NULL GROUP BY ip)
