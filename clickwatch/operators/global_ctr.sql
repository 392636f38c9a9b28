-- Exact clicks over exact displays, null without displays.
SELECT clicks, displays, CASE WHEN displays <> 0 THEN clicks::DOUBLE / displays END AS ctr FROM (
  SELECT count_if(event_type IS NOT DISTINCT FROM 'click')::BIGINT AS clicks,
         count_if(event_type IS NOT DISTINCT FROM 'display')::BIGINT AS displays FROM event_log)
