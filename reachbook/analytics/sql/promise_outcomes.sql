WITH made AS (
    SELECT DISTINCT account, agent, call_date
    FROM calls JOIN dated ON acct_num = account AND queue_date = call_date
    WHERE is_promise AND person IS NOT NULL
),
checked AS (
    SELECT *, EXISTS (SELECT 1 FROM dated WHERE acct_num = account AND queue_date = check_day) AS stayed
    FROM (SELECT *, (SELECT min(queue_date) FROM queue_days WHERE queue_date >= call_date + 7) AS check_day FROM made)
)
SELECT agent, count(*) AS promises, count(check_day) FILTER (WHERE NOT stayed) AS cleared,
       count(*) FILTER (WHERE stayed) AS still_queued, count(*) FILTER (WHERE check_day IS NULL) AS pending,
       cleared / nullif(cleared + still_queued, 0) AS clear_rate
FROM checked
GROUP BY agent
