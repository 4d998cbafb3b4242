SELECT ['associate', 'bucket', 'month'][grouping(p.bucket) + grouping(p.associate) + 1] AS level, report_month,
       coalesce(p.bucket, '') AS bucket, coalesce(p.associate, '') AS associate,
       count(DISTINCT acct_num) AS accounts, count(called) AS contacts, count(*) FILTER (WHERE is_promise) AS promises,
       count(DISTINCT called) AS reached, count(DISTINCT called) FILTER (WHERE is_promise) AS promised,
       reached / accounts AS reach_rate, promised / accounts AS promise_rate
FROM (SELECT *, date_trunc('month', queue_date)::DATE AS report_month FROM pairs JOIN current_batches USING (batch_id)) p
GROUP BY report_month, ROLLUP (p.bucket, p.associate)
HAVING grouping(p.associate) = 1 OR p.associate IS NOT NULL
