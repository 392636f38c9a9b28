-- Density histogram of the per-ip lifetime CTR with Freedman-Diaconis bins capped at 50.
WITH c0 AS (
  SELECT ip, count_if(event_type IS NOT DISTINCT FROM 'click') AS clicks,
         count_if(event_type IS NOT DISTINCT FROM 'display') AS displays
  FROM event_log WHERE ip IS NOT NULL GROUP BY ip
), v AS (SELECT clicks::DOUBLE / displays AS x FROM c0 WHERE displays <> 0
), q AS (
  SELECT count(*) AS n, min(x) AS mn, max(x) AS mx,
         quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM v
), s AS (
  SELECT n, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi,
         least(50, CASE WHEN n < 2 THEN 1
                        WHEN 2 * iqr / pow(n, 1.0 / 3) = 0 THEN floor(sqrt(n))
                        ELSE ceil((mx - mn) / (2 * iqr / pow(n, 1.0 / 3))) END)::INTEGER AS b
  FROM q
), e AS (
  SELECT i AS bin, b, n, lo + i * ((hi - lo) / b) AS bin_lo,
         CASE WHEN i + 1 = b THEN hi ELSE lo + (i + 1) * ((hi - lo) / b) END AS bin_hi
  FROM s, range(0, 50) AS t(i) WHERE n > 0 AND i < b
), c AS (
  SELECT bin, bin_lo, bin_hi, n AS total,
         (SELECT count(*) FROM v WHERE x >= e.bin_lo AND (x < e.bin_hi OR e.bin = e.b - 1))::BIGINT AS n
  FROM e
)
SELECT bin::INTEGER AS bin, bin_lo, bin_hi, n, n / (total * (bin_hi - bin_lo)) AS density FROM c
