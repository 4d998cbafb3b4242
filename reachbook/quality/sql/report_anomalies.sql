WITH kept AS (SELECT * FROM pairs WHERE batch_id IN (SELECT batch_id FROM export_batches)),
sizes AS (
    SELECT batch_id, bucket, count(DISTINCT acct_num) AS accounts, count(called) AS contacts
    FROM (SELECT batch_id, unnest((SELECT list(DISTINCT bucket) FROM kept)) AS bucket FROM export_batches)
    LEFT JOIN kept USING (batch_id, bucket)
    GROUP BY ALL
),
centred AS (
    SELECT *, median(observed::DOUBLE) OVER (PARTITION BY bucket, metric) AS usual
    FROM (SELECT batch_id, bucket, 'accounts' AS metric, accounts AS observed FROM sizes
          UNION ALL SELECT batch_id, bucket, 'contacts', contacts FROM sizes)
)
SELECT *, median(abs(observed - usual)) OVER (PARTITION BY bucket, metric) AS spread
FROM centred
QUALIFY abs(observed - usual) > 5 * greatest(spread, 1)
