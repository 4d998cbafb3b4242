WITH registry AS (SELECT DISTINCT * FROM alias_registry)
SELECT src_pos, batch_id, a.pseudonym AS acct_id, call_ts, s.pseudonym AS agent, action_type, result_type
FROM calls
LEFT JOIN registry a ON a.kind = 'account' AND a.real_value = account
LEFT JOIN registry s ON s.kind = 'staff' AND s.real_value = person
WHERE account IS NULL OR a.pseudonym IS NOT NULL
