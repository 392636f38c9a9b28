-- Headline figures of the dump in one row.
WITH c AS (
  SELECT uid, count_if(event_type IS NOT DISTINCT FROM 'click') AS clicks,
         count_if(event_type IS NOT DISTINCT FROM 'display') AS displays
  FROM event_log WHERE uid IS NOT NULL GROUP BY uid)
SELECT count(*)::BIGINT AS events,
       count_if(event_type IS NOT DISTINCT FROM 'click')::BIGINT AS clicks,
       count_if(event_type IS NOT DISTINCT FROM 'display')::BIGINT AS displays,
       count(DISTINCT impression_id)::BIGINT AS impressions,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM event_log WHERE impression_id IS NOT NULL
                            GROUP BY impression_id))::BIGINT AS max_events_per_impression,
       CASE WHEN count_if(event_type IS NOT DISTINCT FROM 'display') <> 0
            THEN count_if(event_type IS NOT DISTINCT FROM 'click')::DOUBLE
                 / count_if(event_type IS NOT DISTINCT FROM 'display') END AS global_ctr,
       count(DISTINCT uid)::BIGINT AS users, count(DISTINCT ip)::BIGINT AS ips,
       (SELECT min(clicks::DOUBLE / displays) FROM c WHERE clicks > 3 AND displays <> 0) AS heavy_ctr_min,
       (SELECT max(clicks::DOUBLE / displays) FROM c WHERE clicks > 3 AND displays <> 0) AS heavy_ctr_max,
       (SELECT avg(clicks::DOUBLE / displays) FROM c WHERE clicks = 1 AND displays <> 0)::DOUBLE
         AS single_clicker_mean_ctr
FROM event_log
