SELECT field, code, meaning, count(*) AS calls, count(DISTINCT person) AS agents,
       min(call_ts) AS first_ts, max(call_ts) AS last_ts
FROM (SELECT 'action_type' AS field, coalesce(action_type, '') AS code, direction AS meaning, person, call_ts
      FROM calls
      UNION ALL
      SELECT 'result_type', coalesce(result_type, ''),
             CASE WHEN is_promise THEN 'promise'
                  WHEN regexp_matches(upper(result_type), (SELECT '^' || space || '*PP' FROM white)) THEN 'near_promise'
                  ELSE 'other' END,
             person, call_ts
      FROM calls)
GROUP BY ALL
