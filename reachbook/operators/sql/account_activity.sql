SELECT coalesce(q.batch_id, c.batch_id) AS batch_id, q.src_pos AS queue_pos, c.src_pos AS call_pos,
       acct_num, delinq, queue_date, associate, bucket, rpc, direction, result_code,
       coalesce(team = 'GC', false) AS is_gc,
       coalesce(team = 'CR', false) AS is_cr,
       coalesce(team = 'HD', false) AS is_hd,
       agent
FROM (SELECT * FROM queue_entries WHERE acct_num <> '') q
FULL JOIN (SELECT src_pos, batch_id, coalesce(acct_id, '') AS rpc, coalesce(agent, '') AS agent,
                  direction, team, left(coalesce(result_type, ''), 2) AS result_code
           FROM calls) c
ON c.batch_id = q.batch_id AND c.rpc = q.acct_num
