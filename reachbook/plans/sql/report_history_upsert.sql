SELECT business_date, bucket, queue_date, batch_id, deliveries,
       count(DISTINCT acct_num) AS accounts, count(called) AS contacts, count(*) FILTER (WHERE is_promise) AS promises,
       count(DISTINCT called) AS reached, count(DISTINCT called) FILTER (WHERE is_promise) AS promised
FROM pairs JOIN current_batches USING (batch_id)
GROUP BY ALL
