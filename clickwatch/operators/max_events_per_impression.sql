-- Most rows sharing one non-null impression id.
SELECT max(c)::BIGINT AS max_events FROM (
  SELECT count(*) AS c FROM event_log WHERE impression_id IS NOT NULL GROUP BY impression_id)
