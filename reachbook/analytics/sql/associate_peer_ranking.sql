SELECT *, (rank() OVER (PARTITION BY report_month, bucket ORDER BY reach_rate DESC))::INTEGER AS place,
       median(reach_rate) OVER (PARTITION BY report_month, bucket) AS peer_median
FROM (SELECT date_trunc('month', queue_date)::DATE AS report_month, bucket, associate,
             count(DISTINCT (acct_num, queue_date)) AS account_days,
             count(DISTINCT (acct_num, queue_date)) FILTER (WHERE called IS NOT NULL) AS reached_days,
             reached_days / account_days AS reach_rate
      FROM pairs JOIN current_batches USING (batch_id)
      WHERE associate IS NOT NULL GROUP BY 1, 2, 3)
