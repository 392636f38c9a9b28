-- Validation report of the dump: nulls, other types, zero times, repeated lines, orphan clicks.
SELECT count(*)::BIGINT AS rows,
       count_if(event_type IS NULL)::BIGINT AS null_event_type,
       count_if(uid IS NULL)::BIGINT AS null_uid,
       count_if(ip IS NULL)::BIGINT AS null_ip,
       count_if(impression_id IS NULL)::BIGINT AS null_impression_id,
       count_if(ts_sec IS NULL)::BIGINT AS null_ts,
       count_if(event_type IS NOT NULL AND event_type NOT IN ('click', 'display'))::BIGINT AS other_event_type,
       count_if(ts_sec = 0)::BIGINT AS zero_ts,
       (SELECT coalesce(sum(c - 1), 0) FROM (
          SELECT count(*) AS c FROM event_log GROUP BY event_type, uid, ip, impression_id, ts_sec, ua))::BIGINT
         AS repeated_lines,
       (SELECT count(*) FROM (
          SELECT impression_id FROM event_log WHERE impression_id IS NOT NULL GROUP BY impression_id
          HAVING count_if(event_type = 'click') > 0 AND count_if(event_type = 'display') = 0))::BIGINT
         AS clicks_without_display
FROM event_log
