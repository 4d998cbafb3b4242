WITH entries AS (SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY acct_num ORDER BY queue_date) = 1)
SELECT date_trunc('week', queue_date)::DATE AS week_start, bucket, count(*) AS accounts, count(wait) AS reached,
       count(*) FILTER (WHERE wait = 0) AS same_day, count(*) FILTER (WHERE wait <= 7) AS within_7_days,
       median(wait::DOUBLE) AS median_wait
FROM (SELECT *, (SELECT min(call_date) FROM calls WHERE account = acct_num AND call_date >= queue_date) - queue_date AS wait
      FROM entries)
GROUP BY ALL
