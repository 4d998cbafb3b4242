SELECT *, sum(calls) OVER (PARTITION BY call_month ORDER BY lag_days) / sum(calls) OVER (PARTITION BY call_month) AS arrived_share
FROM (SELECT date_trunc('month', call_ts)::DATE AS call_month, (first_seen - call_ts::DATE)::INTEGER AS lag_days,
             count(*) AS calls
      FROM (SELECT call_ts, min(received_at)::DATE AS first_seen
            FROM call_log JOIN export_batches USING (batch_id)
            WHERE call_ts IS NOT NULL
            GROUP BY acct_id, call_ts, agent, action_type, result_type)
      GROUP BY ALL)
