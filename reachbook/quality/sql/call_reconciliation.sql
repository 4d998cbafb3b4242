SELECT batch_id, count(*) AS calls,
       count(*) FILTER (WHERE account IS NULL) AS no_account,
       count(*) FILTER (WHERE account IS NOT NULL AND matches = 0) AS unqueued,
       count(*) FILTER (WHERE matches > 0 AND dated_matches = 0) AS undated,
       count(*) FILTER (WHERE dated_matches > 0) AS reported,
       sum(greatest(dated_matches - 1, 0))::BIGINT AS extra_counts
FROM (SELECT c.src_pos, c.batch_id, c.account, count(q.src_pos) AS matches, count(q.queue_date) AS dated_matches
      FROM calls c LEFT JOIN queued q ON q.batch_id = c.batch_id AND q.acct_num = c.account
      GROUP BY ALL)
GROUP BY batch_id
