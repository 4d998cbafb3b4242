SELECT *, "matched" = 0 AS mismatch
FROM (SELECT batch_id,
             (SELECT count(DISTINCT associate) FROM queued q WHERE q.batch_id = b.batch_id) AS associates,
             (SELECT count(DISTINCT person) FROM calls c WHERE c.batch_id = b.batch_id) AS agents,
             (SELECT count(associate)
              FROM (SELECT batch_id, associate FROM queued INTERSECT SELECT batch_id, person FROM calls) m
              WHERE m.batch_id = b.batch_id) AS "matched"
      FROM (SELECT batch_id FROM queue_entries UNION SELECT batch_id FROM call_log) b)
