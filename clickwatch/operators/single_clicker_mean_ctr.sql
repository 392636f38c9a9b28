-- Unweighted mean lifetime CTR of users with exactly one click and a display.
WITH c AS (
  SELECT uid, count_if(event_type IS NOT DISTINCT FROM 'click') AS clicks,
         count_if(event_type IS NOT DISTINCT FROM 'display') AS displays
  FROM event_log WHERE uid IS NOT NULL GROUP BY uid)
SELECT avg(clicks::DOUBLE / displays)::DOUBLE AS mean_ctr FROM c WHERE clicks = 1 AND displays <> 0
