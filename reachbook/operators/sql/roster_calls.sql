SELECT * FROM call_log c
WHERE EXISTS (SELECT 1 FROM queued q WHERE q.batch_id = c.batch_id AND q.associate = c.agent)
