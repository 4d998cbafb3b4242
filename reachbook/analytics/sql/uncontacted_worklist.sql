SELECT acct_num, bucket, associate, delinq, last_call_ts,
       row_number() OVER (PARTITION BY bucket, associate ORDER BY delinq DESC NULLS LAST, acct_num) AS list_position
FROM (SELECT *, (SELECT max(call_ts) FROM calls WHERE account = acct_num AND call_date <= queue_date) AS last_call_ts
      FROM states WHERE queue_date = (SELECT max(queue_date) FROM dated))
WHERE last_call_ts IS NULL OR last_call_ts::DATE <= queue_date - 7
