WITH lines AS (
    SELECT *, 'RPC_Summary' AS report, '' AS listed FROM pairs
    UNION ALL
    SELECT *, 'Queue_Summary', associate FROM pairs WHERE associate IS NOT NULL
    UNION ALL
    SELECT *, 'Agent_Summary', person FROM pairs p
    WHERE EXISTS (SELECT 1 FROM queued q WHERE q.batch_id = p.batch_id AND q.associate = p.person)
)
SELECT batch_id, report,
       coalesce(output_header, strftime(received_at, '%Y_%m_%d')) || '_' || report || '.csv' AS file_name,
       count(DISTINCT (bucket, listed, queue_date)) FILTER (WHERE bucket IS NOT NULL) AS row_count,
       count(called) AS contacts, count(*) FILTER (WHERE is_promise) AS promises, count(bucket) > 0 AS written
FROM (SELECT *, unnest(['RPC_Summary', 'Queue_Summary', 'Agent_Summary']) AS report FROM export_batches)
LEFT JOIN lines USING (batch_id, report)
GROUP BY 1, 2, 3
