SELECT bucket, queue_date, count(*) AS accounts,
       count(*) FILTER (WHERE reported) AS reached_reported,
       count(*) FILTER (WHERE on_day) AS reached_on_day,
       count(*) FILTER (WHERE on_day AND NOT reported) AS gained,
       count(*) FILTER (WHERE reported AND NOT on_day) AS lost
FROM (SELECT *, EXISTS (SELECT 1 FROM calls WHERE account = a.acct_num AND call_date = a.queue_date) AS on_day
      FROM (SELECT bucket, queue_date, acct_num, count(called) > 0 AS reported FROM pairs GROUP BY ALL) a)
GROUP BY ALL
