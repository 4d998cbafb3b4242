WITH RECURSIVE made AS (
    SELECT *, row_number() OVER (PARTITION BY account ORDER BY call_ts, src_pos) AS n,
           count(*) OVER (PARTITION BY account) AS total
    FROM calls WHERE is_promise AND account IS NOT NULL AND call_ts IS NOT NULL
),
credits AS (
    SELECT account, n, call_date, 1 AS credit_no FROM made WHERE n = 1
    UNION ALL
    SELECT m.account, min(m.n), min(m.call_date), c.credit_no + 1
    FROM credits c JOIN made m ON m.account = c.account AND m.call_date >= c.call_date + 7
    GROUP BY m.account, c.credit_no
)
SELECT acct_id, credit_no, src_pos, call_ts, agent,
       coalesce(lead(n) OVER (PARTITION BY account ORDER BY n), total + 1) - n - 1 AS renewals
FROM credits JOIN made USING (account, n)
