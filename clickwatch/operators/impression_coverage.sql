-- Distinct non-null impressions next to exact display rows.
SELECT count(DISTINCT impression_id)::BIGINT AS impressions,
       count_if(event_type IS NOT DISTINCT FROM 'display')::BIGINT AS displays
FROM event_log
