WITH owners AS (
    SELECT batch_id, associate, list_sort(list(DISTINCT bucket)) AS buckets,
           count(DISTINCT acct_num) AS accounts
    FROM queued WHERE associate IS NOT NULL GROUP BY ALL
),
logged AS (
    SELECT batch_id, person AS associate,
           EXISTS (SELECT 1 FROM queued q
                   WHERE q.batch_id = c.batch_id AND q.associate = c.person AND q.acct_num = c.account) AS own
    FROM calls c
)
SELECT batch_id, associate, buckets, accounts,
       count(own) AS calls_logged, count(*) FILTER (WHERE own) AS own_calls
FROM owners LEFT JOIN logged USING (batch_id, associate)
GROUP BY ALL
