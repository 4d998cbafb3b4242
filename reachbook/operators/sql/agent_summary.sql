SELECT batch_id, bucket AS Bucket, person AS Agent, queue_date AS "Date",
       count(DISTINCT called) AS Unique_RPC,
       count(DISTINCT called) FILTER (WHERE is_promise) AS Unique_PTP,
       count(*) FILTER (WHERE direction = 'OB') AS Outbound_RPC,
       count(*) FILTER (WHERE direction = 'OB' AND is_promise) AS Outbound_PTP,
       count(*) FILTER (WHERE direction = 'IB') AS Inbound_RPC,
       count(*) FILTER (WHERE direction = 'IB' AND is_promise) AS Inbound_PTP
FROM pairs p
WHERE EXISTS (SELECT 1 FROM queued q WHERE q.batch_id = p.batch_id AND q.associate = p.person)
GROUP BY batch_id, bucket, person, queue_date
