WITH spellings AS (
    SELECT account, coalesce(nullif(ltrim(stripped, '0'), ''), '0') AS repaired
    FROM (SELECT DISTINCT account,
                 regexp_replace(account, (SELECT '^' || space || '+|' || space || '+$' FROM white), '', 'g') AS stripped
          FROM both_sides)
    WHERE stripped <> ''
),
lost AS (
    SELECT * FROM calls c JOIN spellings USING (account)
    WHERE NOT EXISTS (SELECT 1 FROM queued q WHERE q.batch_id = c.batch_id AND q.acct_num = c.account)
)
SELECT batch_id, acct_id, min(acct_num) AS acct_num, count(DISTINCT acct_num) AS spellings,
       count(DISTINCT lost.src_pos) AS calls, count(DISTINCT lost.src_pos) FILTER (WHERE is_promise) AS promises
FROM lost JOIN (SELECT * FROM queued JOIN spellings ON account = acct_num) USING (batch_id, repaired)
GROUP BY batch_id, acct_id
