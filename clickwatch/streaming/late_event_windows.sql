-- Per uid and 60/30 s window: decoded events that arrived within 10 s of the window end, and the rest.
WITH m AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *, try(decode(msg_value)) AS txt
  FROM ad_messages WHERE topic IN ('clicks', 'displays')
), j AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND trim(txt) <> '' AND json_valid(txt)
                  AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS js
  FROM m
), f AS (
  SELECT broker_time, js->>'eventType' AS event_type, js->>'uid' AS uid, js->>'ip' AS ip,
         js->>'impressionId' AS impression_id, TRY_CAST(js->>'timestamp' AS DECIMAL(38, 18)) AS tsd
  FROM j WHERE js IS NOT NULL
), e AS (
  SELECT uid, trunc(tsd)::BIGINT AS ts_sec, epoch_ms(broker_time) AS arrival_ms FROM f
  WHERE event_type IS NOT NULL AND uid IS NOT NULL AND ip IS NOT NULL AND impression_id IS NOT NULL
    AND tsd > -1 AND tsd < 253402300800
), w AS (
  SELECT uid, arrival_ms, ts_sec - (((ts_sec % 30) + 30) % 30) - 30 * i AS window_start
  FROM e, range(0, 2) AS t(i)
)
SELECT uid, window_start, window_start + 60 AS window_end,
       count_if(arrival_ms < (window_start + 60) * 1000 + 9999)::BIGINT AS on_time,
       count_if(NOT (arrival_ms < (window_start + 60) * 1000 + 9999))::BIGINT AS late
FROM w GROUP BY uid, window_start
