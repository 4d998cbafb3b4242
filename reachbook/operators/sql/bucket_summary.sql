SELECT batch_id, bucket AS Bucket, queue_date AS "Date",
       count(DISTINCT acct_num) AS Queue_total,
       count(called) AS Total_RPC,
       count(DISTINCT called) AS Unique_RPC,
       count(*) FILTER (WHERE is_promise) AS Total_PTP,
       count(DISTINCT called) FILTER (WHERE is_promise) AS Unique_PTP,
       Unique_RPC / Queue_total AS U_RPC_Q,
       Unique_PTP / Queue_total AS U_PTP_Q,
       count(*) FILTER (WHERE direction = 'OB') AS Outbound_RPC,
       count(*) FILTER (WHERE direction = 'OB' AND is_promise) AS Outbound_PTP,
       count(*) FILTER (WHERE direction = 'IB') AS Inbound_RPC,
       count(*) FILTER (WHERE direction = 'IB' AND is_promise) AS Inbound_PTP,
       count(*) FILTER (WHERE team = 'HD') AS HD_RPC,
       count(*) FILTER (WHERE team = 'HD' AND is_promise) AS HD_PTP,
       count(*) FILTER (WHERE team = 'HD' AND direction = 'OB') AS HD_OB_RPC,
       count(*) FILTER (WHERE team = 'HD' AND direction = 'OB' AND is_promise) AS HD_OB_PTP,
       count(*) FILTER (WHERE team = 'HD' AND direction = 'IB') AS HD_IB_RPC,
       count(*) FILTER (WHERE team = 'HD' AND direction = 'IB' AND is_promise) AS HD_IB_PTP,
       count(*) FILTER (WHERE team = 'GC') AS GC_RPC,
       count(*) FILTER (WHERE team = 'GC' AND is_promise) AS GC_PTP,
       count(*) FILTER (WHERE team = 'GC' AND direction = 'OB') AS GC_OB_RPC,
       count(*) FILTER (WHERE team = 'GC' AND direction = 'OB' AND is_promise) AS GC_OB_PTP,
       count(*) FILTER (WHERE team = 'GC' AND direction = 'IB') AS GC_IB_RPC,
       count(*) FILTER (WHERE team = 'GC' AND direction = 'IB' AND is_promise) AS GC_IB_PTP,
       count(*) FILTER (WHERE team = 'CR') AS CR_RPC,
       count(*) FILTER (WHERE team = 'CR' AND is_promise) AS CR_PTP,
       count(*) FILTER (WHERE team = 'CR' AND direction = 'OB') AS CR_OB_RPC,
       count(*) FILTER (WHERE team = 'CR' AND direction = 'OB' AND is_promise) AS CR_OB_PTP,
       count(*) FILTER (WHERE team = 'CR' AND direction = 'IB') AS CR_IB_RPC,
       count(*) FILTER (WHERE team = 'CR' AND direction = 'IB' AND is_promise) AS CR_IB_PTP
FROM pairs
GROUP BY batch_id, bucket, queue_date
