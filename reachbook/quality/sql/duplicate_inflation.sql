SELECT p.batch_id, bucket, queue_date,
       count(called) AS reported_calls,
       count(DISTINCT (acct_id, call_ts, agent, action_type, result_type)) FILTER (WHERE called IS NOT NULL) AS clean_calls,
       count(*) FILTER (WHERE is_promise) AS reported_promises,
       count(DISTINCT (acct_id, call_ts, agent, action_type, result_type)) FILTER (WHERE is_promise) AS clean_promises,
       reported_calls / nullif(clean_calls, 0) AS inflation
FROM pairs p LEFT JOIN call_log c ON c.src_pos = p.call_pos
GROUP BY p.batch_id, bucket, queue_date
