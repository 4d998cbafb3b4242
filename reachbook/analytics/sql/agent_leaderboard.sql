SELECT week_start, agent, team,
       (rank() OVER (PARTITION BY week_start, team ORDER BY promised DESC, reached DESC))::INTEGER AS place,
       promised, reached
FROM (SELECT date_trunc('week', call_date)::DATE AS week_start, agent, team,
             count(DISTINCT account) FILTER (WHERE is_promise) AS promised, count(DISTINCT account) AS reached
      FROM calls WHERE account IS NOT NULL AND person IS NOT NULL AND call_ts IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10
