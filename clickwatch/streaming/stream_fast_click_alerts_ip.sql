-- Live latency alerts per ip: running mean gap over pairs in (window_start, impression_id) order below 1 s.
WITH m AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *, try(decode(msg_value)) AS txt
  FROM ad_messages WHERE topic IN ('clicks', 'displays')
), j AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND trim(txt) <> '' AND json_valid(txt)
                  AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS js
  FROM m
), f AS (
  SELECT topic, kafka_partition, kafka_offset, broker_time, js->>'eventType' AS event_type,
         js->>'uid' AS uid, js->>'ip' AS ip, js->>'impressionId' AS impression_id,
         TRY_CAST(js->>'timestamp' AS DECIMAL(38, 18)) AS tsd
  FROM j WHERE js IS NOT NULL
), e AS (
  SELECT topic, kafka_partition, kafka_offset, epoch_us(broker_time) AS arr_us, epoch_ms(broker_time) AS arr,
         event_type, uid, ip, impression_id, trunc(tsd)::BIGINT AS ts_sec FROM f
  WHERE event_type IS NOT NULL AND uid IS NOT NULL AND ip IS NOT NULL AND impression_id IS NOT NULL
    AND tsd > -1 AND tsd < 253402300800
), w AS (
  SELECT *, ts_sec - (((ts_sec % 30) + 30) % 30) - 30 * i AS window_start
  FROM e, range(0, 2) AS t(i)
), ok AS (SELECT * FROM w WHERE arr < (window_start + 60) * 1000 + 9999), g AS (
  SELECT impression_id, window_start, count(*) AS n, max(ts_sec) - min(ts_sec) AS gap_sec,
         arg_min({'uid': uid, 'ip': ip}, (arr_us, topic, kafka_partition, kafka_offset)) AS f
  FROM ok GROUP BY impression_id, window_start
), r AS (
  SELECT f.ip AS ip, window_start, impression_id,
         sum(gap_sec) OVER (PARTITION BY f.ip ORDER BY window_start, impression_id ROWS UNBOUNDED PRECEDING) AS gap_sum,
         count(*) OVER (PARTITION BY f.ip ORDER BY window_start, impression_id ROWS UNBOUNDED PRECEDING) AS pairs
  FROM g WHERE n = 2 AND f.ip IS NOT NULL
)
SELECT ip, window_start, window_start + 60 AS window_end, impression_id,
       (gap_sum::FLOAT / pairs::FLOAT)::FLOAT::DOUBLE AS mean_gap, 'Fraudulent ip (Timestamp between click and display)' AS label
FROM r WHERE (gap_sum::FLOAT / pairs::FLOAT)::FLOAT::DOUBLE < 1.0
