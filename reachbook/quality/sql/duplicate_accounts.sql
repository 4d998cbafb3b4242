SELECT batch_id, acct_num, count(*) AS copies, list_sort(list(DISTINCT bucket)) AS buckets, min(src_pos) AS first_pos
FROM queued
GROUP BY batch_id, acct_num
HAVING count(*) > 1
