-- Rows per exact event type (null is a group), most frequent first.
SELECT event_type, count(*)::BIGINT AS events FROM event_log GROUP BY event_type
ORDER BY events DESC, event_type ASC NULLS LAST
