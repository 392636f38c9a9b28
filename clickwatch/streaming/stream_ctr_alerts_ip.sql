-- Live high-CTR alerts per ip under the arrival-time lateness rule.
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
  SELECT *, ts_sec - (((ts_sec % 60) + 60) % 60) - 60 * i AS window_start
  FROM e, range(0, 5) AS t(i)
), ok AS (SELECT * FROM w WHERE arr < (window_start + 300) * 1000 + 9999), m2 AS (
  SELECT ip, window_start, window_start + 300 AS window_end,
         count_if(event_type IS NOT DISTINCT FROM 'click')::BIGINT AS clicks,
         count_if(NOT (event_type IS NOT DISTINCT FROM 'click'))::BIGINT AS displays
  FROM ok GROUP BY ip, window_start
)
SELECT ip, window_start, window_end, clicks, displays,
       CASE WHEN displays > 0 THEN (clicks::FLOAT / displays::FLOAT)::FLOAT::DOUBLE ELSE 0.0 END AS ctr, 'Fraudulent IP' AS label FROM m2
WHERE CASE WHEN displays > 0 THEN (clicks::FLOAT / displays::FLOAT)::FLOAT::DOUBLE ELSE 0.0 END > 0.2
  AND clicks > 3 AND clicks < displays
