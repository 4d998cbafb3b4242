SELECT *, promises / calls AS promise_share, calls / sum(calls) OVER (PARTITION BY direction) AS volume_share
FROM (SELECT isodow(call_ts)::INTEGER AS iso_weekday, hour(call_ts)::INTEGER AS hour_of_day, direction,
             count(*) AS calls, count(*) FILTER (WHERE is_promise) AS promises
      FROM unique_calls WHERE call_ts IS NOT NULL GROUP BY ALL)
