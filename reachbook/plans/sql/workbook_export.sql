SELECT batch_id, (n // 1048575)::INTEGER AS file_no, (n % 1048575 + 1)::INTEGER AS row_idx,
       nullif(acct_id, '') AS acct_id, date_trunc('second', call_ts) AS call_ts, nullif(agent, '') AS agent,
       nullif(action_type, '') AS action_type, nullif(result_type, '') AS result_type
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY src_pos) - 1 AS n FROM call_log)
