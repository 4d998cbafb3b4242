SELECT acct_num, bucket, delinq, associate, min(queue_date) OVER (PARTITION BY acct_num) AS first_date,
       queue_date AS last_date, queue_date = max(queue_date) OVER () AS in_queue
FROM dated
QUALIFY row_number() OVER (PARTITION BY acct_num ORDER BY queue_date DESC, src_pos DESC) = 1
