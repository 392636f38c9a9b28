-- Number of rows in the dump.
SELECT count(*)::BIGINT AS events FROM event_log
