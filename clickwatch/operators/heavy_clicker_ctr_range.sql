-- Lifetime CTR range of users with more than three clicks.
WITH c AS (
  SELECT uid, count_if(event_type IS NOT DISTINCT FROM 'click') AS clicks,
         count_if(event_type IS NOT DISTINCT FROM 'display') AS displays
  FROM event_log WHERE uid IS NOT NULL GROUP BY uid)
SELECT min(clicks::DOUBLE / displays) AS min_ctr, max(clicks::DOUBLE / displays) AS max_ctr
FROM c WHERE clicks > 3 AND displays <> 0
