SELECT date_trunc('hour', call_ts) AS hour_start, team,
       count(*) FILTER (WHERE direction = 'OB') AS outbound_calls,
       count(*) FILTER (WHERE direction = 'OB' AND is_promise) AS outbound_promises,
       count(*) FILTER (WHERE direction = 'IB') AS inbound_calls,
       count(*) FILTER (WHERE direction = 'IB' AND is_promise) AS inbound_promises
FROM calls
WHERE call_ts IS NOT NULL
GROUP BY ALL
