WITH marked AS (
    SELECT *, lag(day_no) OVER days IS DISTINCT FROM day_no - 1
              OR lag(bucket) OVER days <> bucket
              OR lag(associate) OVER days IS DISTINCT FROM associate AS opens
    FROM states JOIN queue_days USING (queue_date)
    WINDOW days AS (PARTITION BY acct_num ORDER BY day_no)
)
SELECT acct_num, min(queue_date) AS valid_from, last(next_date ORDER BY day_no) AS valid_to, bucket, associate,
       count(*) AS queue_days, max(delinq) AS max_delinq
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY acct_num ORDER BY day_no) AS period_no FROM marked)
GROUP BY acct_num, bucket, associate, period_no
