-- Gaussian kernel density of the per-ip lifetime CTR, Scott's bandwidth, on 100 points.
WITH c AS (
  SELECT ip, count_if(event_type IS NOT DISTINCT FROM 'click') AS clicks,
         count_if(event_type IS NOT DISTINCT FROM 'display') AS displays
  FROM event_log WHERE ip IS NOT NULL GROUP BY ip
), v AS (SELECT clicks::DOUBLE / displays AS x FROM c WHERE displays <> 0
), s0 AS (SELECT count(*) AS n, min(x) AS mn, max(x) AS mx, stddev_samp(x) * pow(count(*), -0.2) AS h FROM v
), s AS (SELECT n, mn - 3 * h AS a, mx + 3 * h AS b, h FROM s0
), p AS (SELECT j, a + (j * (b - a)) / 99 AS point, n, h FROM s, range(0, 100) AS t(j) WHERE n > 0 AND h > 0)
SELECT j::INTEGER AS point_index, point,
       sum(exp(-0.5 * pow((point - x) / h, 2))) / sqrt(2 * pi()) / (n * h) AS density
FROM p, v GROUP BY j, point, n, h
