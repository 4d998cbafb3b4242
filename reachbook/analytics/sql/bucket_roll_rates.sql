WITH openings AS (SELECT date_trunc('month', queue_date) AS month, min(queue_date) AS day FROM dated GROUP BY 1)
SELECT *, accounts / sum(accounts) OVER (PARTITION BY from_date, from_bucket) AS roll_rate
FROM (SELECT a.day AS from_date, s.bucket AS from_bucket, coalesce(t.bucket, '(left)') AS to_bucket,
             b.day AS to_date, count(*) AS accounts
      FROM openings a
      JOIN openings b ON b.month = a.month + INTERVAL 1 MONTH
      JOIN states s ON s.queue_date = a.day
      LEFT JOIN states t ON t.acct_num = s.acct_num AND t.queue_date = b.day
      GROUP BY ALL)
