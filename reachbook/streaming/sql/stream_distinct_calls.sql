SELECT acct_id, call_ts, agent, action_type, result_type, direction, team, is_promise
FROM unique_calls
WHERE account IS NOT NULL AND call_ts IS NOT NULL
