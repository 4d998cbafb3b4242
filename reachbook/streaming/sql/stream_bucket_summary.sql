SELECT batch_id, bucket, queue_date, count(DISTINCT acct_num) AS accounts,
       count(called) AS contacts, count(DISTINCT called) AS reached,
       count(*) FILTER (WHERE is_promise) AS promises, count(DISTINCT called) FILTER (WHERE is_promise) AS promised,
       reached / accounts AS reach_rate, promised / accounts AS promise_rate
FROM pairs
GROUP BY batch_id, bucket, queue_date
