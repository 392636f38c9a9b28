-- Gaussian kernel density of the per-uid lifetime CTR, bandwidth 0.1, on 100 points.
WITH c AS (
  SELECT uid, count_if(event_type IS NOT DISTINCT FROM 'click') AS clicks,
         count_if(event_type IS NOT DISTINCT FROM 'display') AS displays
  FROM event_log WHERE uid IS NOT NULL GROUP BY uid
), v AS (SELECT clicks::DOUBLE / displays AS x FROM c WHERE displays <> 0
), s AS (SELECT count(*) AS n, min(x) - 3 * 0.1 AS a, max(x) + 3 * 0.1 AS b, 0.1 AS h FROM v
), p AS (SELECT j, a + (j * (b - a)) / 99 AS point, n, h FROM s, range(0, 100) AS t(j) WHERE n > 0 AND h > 0)
SELECT j::INTEGER AS point_index, point,
       sum(exp(-0.5 * pow((point - x) / h, 2))) / sqrt(2 * pi()) / (n * h) AS density
FROM p, v GROUP BY j, point, n, h
