WITH labels AS (
    SELECT batch_id, person AS associate, left(person, 2) || '-Agent ' || min(n) AS label
    FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY side DESC, src_pos) - 1 AS n FROM both_sides)
    GROUP BY batch_id, person
)
SELECT batch_id, bucket AS Bucket, label AS Associate, queue_date AS "Date",
       count(DISTINCT acct_num) AS Queue, count(called) AS Total_RPC, count(DISTINCT called) AS Unique_RPC,
       count(*) FILTER (WHERE is_promise) AS Total_PTP,
       count(DISTINCT called) FILTER (WHERE is_promise) AS Unique_PTP,
       count(called) FILTER (WHERE lower(left(coalesce(person, ''), 2)) NOT IN ('gc', 'cr')) AS HD_RPC,
       count(called) FILTER (WHERE lower(left(person, 2)) = 'gc') AS GC_RPC,
       count(called) FILTER (WHERE lower(left(person, 2)) = 'cr') AS CR_RPC
FROM pairs JOIN labels USING (batch_id, associate)
GROUP BY batch_id, bucket, label, queue_date
