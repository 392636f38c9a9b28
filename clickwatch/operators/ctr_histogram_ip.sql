-- Ten equal-width bins of the per-ip lifetime CTR (last bin closed, empty bins kept).
WITH c AS (
  SELECT ip, count_if(event_type IS NOT DISTINCT FROM 'click') AS clicks,
         count_if(event_type IS NOT DISTINCT FROM 'display') AS displays
  FROM event_log WHERE ip IS NOT NULL GROUP BY ip
), v AS (SELECT clicks::DOUBLE / displays AS x FROM c WHERE displays <> 0
), s AS (
  SELECT count(*) AS n, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, 10 AS b FROM v
), e AS (
  SELECT i AS bin, lo + i * ((hi - lo) / b) AS bin_lo,
         CASE WHEN i + 1 = b THEN hi ELSE lo + (i + 1) * ((hi - lo) / b) END AS bin_hi
  FROM s, range(0, 10) AS t(i) WHERE n > 0
)
SELECT bin::INTEGER AS bin, bin_lo, bin_hi,
       (SELECT count(*) FROM v WHERE x >= e.bin_lo AND (x < e.bin_hi OR e.bin = 9))::BIGINT AS n
FROM e
