WITH resent AS (
    SELECT batch_id, business_date,
           lag(batch_id) OVER (PARTITION BY business_date ORDER BY received_at, batch_id) AS previous_batch_id
    FROM export_batches QUALIFY previous_batch_id IS NOT NULL
),
contents AS (
    SELECT batch_id, 'queue' AS side, to_json((bucket, acct_num, delinq, queue_date, associate))::VARCHAR AS content
    FROM queue_entries
    UNION ALL
    SELECT batch_id, 'calls', to_json((acct_id, call_ts, agent, action_type, result_type))::VARCHAR FROM call_log
),
earlier AS (SELECT r.batch_id, side, content FROM resent r JOIN contents c ON c.batch_id = r.previous_batch_id),
changes AS (
    SELECT *, 'unchanged' AS change FROM (FROM contents INTERSECT ALL FROM earlier)
    UNION ALL SELECT *, 'added' FROM (FROM contents EXCEPT ALL FROM earlier)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT ALL FROM contents)
)
SELECT batch_id, side, previous_batch_id, business_date,
       count(*) FILTER (WHERE change = 'unchanged') AS unchanged,
       count(*) FILTER (WHERE change = 'added') AS added,
       count(*) FILTER (WHERE change = 'removed') AS removed
FROM (SELECT *, unnest(['queue', 'calls']) AS side FROM resent) LEFT JOIN changes USING (batch_id, side)
GROUP BY ALL
