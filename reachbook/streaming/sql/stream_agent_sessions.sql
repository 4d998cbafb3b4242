WITH marked AS (
    SELECT *, call_ts >= lag(call_ts) OVER (PARTITION BY agent ORDER BY call_ts) + INTERVAL 30 MINUTE AS opens
    FROM calls WHERE person IS NOT NULL AND call_ts IS NOT NULL
)
SELECT agent, min(call_ts) AS session_start, max(call_ts) AS session_end,
       count(*) AS calls, count(*) FILTER (WHERE is_promise) AS promises
FROM (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY agent ORDER BY call_ts) AS session_no FROM marked)
GROUP BY agent, session_no
