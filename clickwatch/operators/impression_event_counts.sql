-- Number of impressions per number of rows under the impression id.
SELECT c::BIGINT AS events_per_impression, count(*)::BIGINT AS impressions FROM (
  SELECT count(*) AS c FROM event_log WHERE impression_id IS NOT NULL GROUP BY impression_id)
GROUP BY c
