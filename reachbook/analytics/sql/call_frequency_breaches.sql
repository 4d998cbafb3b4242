WITH daily AS (
    SELECT acct_id, call_date, count(*) AS calls_on_day
    FROM unique_calls WHERE direction = 'OB' AND account IS NOT NULL AND call_ts IS NOT NULL GROUP BY ALL
)
SELECT d.*, sum(w.calls_on_day)::BIGINT AS calls_7d
FROM daily d JOIN daily w ON w.acct_id = d.acct_id AND w.call_date BETWEEN d.call_date - 6 AND d.call_date
GROUP BY ALL
HAVING calls_7d > 7
