-- What has landed, as unbroken ranges of offsets per broker partition.
WITH offsets AS (
    SELECT DISTINCT topic, kafka_partition, kafka_offset
    FROM ad_messages
    WHERE topic IN ('clicks', 'displays')
), numbered AS (
    SELECT *, kafka_offset - row_number() OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS run
    FROM offsets
)
SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset, count(*) AS messages
FROM numbered
GROUP BY topic, kafka_partition, run
