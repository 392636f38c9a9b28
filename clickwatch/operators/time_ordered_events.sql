-- Every event with its place in time order.
WITH events AS (
    -- Accepted broker messages as typed events, one row per (topic, partition, offset).
    WITH m AS (
      SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *, try(decode(msg_value)) AS txt
      FROM ad_messages WHERE topic IN ('clicks', 'displays')
    ), j AS (
      SELECT *, CASE WHEN txt IS NOT NULL AND trim(txt) <> '' AND json_valid(txt)
                      AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS js
      FROM m
    ), f AS (
      SELECT *, js->>'eventType' AS event_type, js->>'uid' AS uid, js->>'ip' AS ip,
             js->>'impressionId' AS impression_id,
             TRY_CAST(js->>'timestamp' AS DECIMAL(38, 18)) AS tsd
      FROM j WHERE js IS NOT NULL
    )
    SELECT topic, kafka_partition, kafka_offset, broker_time, event_type, uid, ip, impression_id,
           trunc(tsd)::BIGINT AS ts_sec, to_timestamp(trunc(tsd)::BIGINT) AS event_time
    FROM f
    WHERE event_type IS NOT NULL AND uid IS NOT NULL AND ip IS NOT NULL AND impression_id IS NOT NULL
      AND tsd > -1 AND tsd < 253402300800
)
SELECT row_number() OVER (ORDER BY ts_sec, topic, kafka_partition, kafka_offset) AS position,
       topic, kafka_partition, kafka_offset, event_type, uid, ip, impression_id, ts_sec
FROM events
