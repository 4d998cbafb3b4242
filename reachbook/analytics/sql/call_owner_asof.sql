SELECT c.src_pos, queue_date, bucket, associate, delinq, coalesce(person = associate, false) AS by_owner
FROM calls c LEFT JOIN dated q ON acct_num = account AND queue_date BETWEEN call_date - 7 AND call_date
QUALIFY row_number() OVER (PARTITION BY c.src_pos ORDER BY queue_date DESC, q.src_pos DESC) = 1
