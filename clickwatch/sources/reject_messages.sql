-- Broker messages that cannot be decoded, with the first failing reason and raw bytes.
WITH m AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *, try(decode(msg_value)) AS txt
  FROM ad_messages WHERE topic IN ('clicks', 'displays')
), j AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND trim(txt) <> '' AND json_valid(txt)
                  AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS js
  FROM m
), r AS (
  SELECT *, CASE
      WHEN js IS NULL THEN 'not_json'
      WHEN js->>'eventType' IS NULL OR js->>'uid' IS NULL OR js->>'ip' IS NULL
           OR js->>'impressionId' IS NULL OR js->>'timestamp' IS NULL THEN 'missing_field'
      WHEN TRY_CAST(js->>'timestamp' AS DECIMAL(38, 18)) IS NULL
           OR NOT (TRY_CAST(js->>'timestamp' AS DECIMAL(38, 18)) > -1
                   AND TRY_CAST(js->>'timestamp' AS DECIMAL(38, 18)) < 253402300800) THEN 'bad_timestamp'
    END AS reason
  FROM j
)
SELECT topic, kafka_partition, kafka_offset, broker_time, reason, msg_value AS raw_value
FROM r WHERE reason IS NOT NULL
