SELECT bucket, queue_date, count(DISTINCT acct_num) AS accounts, count(DISTINCT account) AS reached_7d,
       count(DISTINCT account) FILTER (WHERE is_promise) AS promised_7d,
       reached_7d / accounts AS reach_rate, promised_7d / accounts AS promise_rate
FROM dated LEFT JOIN calls ON account = acct_num AND call_date BETWEEN queue_date - 6 AND queue_date
GROUP BY bucket, queue_date
