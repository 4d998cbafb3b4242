SELECT acct_id, count(*) OVER own AS calls, count(*) FILTER (WHERE is_promise) OVER own AS promises,
       call_ts AS last_call_ts, agent AS last_agent, result_type AS last_result,
       max(call_ts) FILTER (WHERE is_promise) OVER own AS last_promise_ts
FROM calls
WHERE account IS NOT NULL
WINDOW own AS (PARTITION BY acct_id)
QUALIFY row_number() OVER (PARTITION BY acct_id ORDER BY call_ts DESC NULLS LAST, src_pos DESC) = 1
