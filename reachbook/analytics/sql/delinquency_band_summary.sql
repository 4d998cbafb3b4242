SELECT batch_id, queue_date,
       CASE WHEN delinq IS NULL THEN 'unknown' WHEN delinq < 2 THEN 'under 2' WHEN delinq <= 30 THEN '2-30'
            WHEN delinq <= 59 THEN '31-59' ELSE '60+' END AS band,
       count(DISTINCT acct_num) AS accounts, count(called) AS contacts, count(*) FILTER (WHERE is_promise) AS promises,
       count(DISTINCT called) AS reached, count(DISTINCT called) FILTER (WHERE is_promise) AS promised,
       reached / accounts AS reach_rate, promised / accounts AS promise_rate
FROM pairs
GROUP BY batch_id, queue_date, band
