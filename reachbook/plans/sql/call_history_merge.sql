SELECT min(src_pos) AS first_pos, acct_id, call_ts, agent, action_type, result_type,
       arg_min(batch_id, src_pos) AS first_batch_id, arg_max(batch_id, src_pos) AS last_batch_id,
       count(*) AS copies, count(DISTINCT batch_id) AS batches
FROM call_log
GROUP BY ALL
