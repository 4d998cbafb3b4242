SELECT kind, identifier,
       count(*) FILTER (WHERE side = 'queue') AS queue_rows, count(*) FILTER (WHERE side = 'calls') AS call_rows
FROM (SELECT side, 'account' AS kind, account AS identifier FROM both_sides
      UNION ALL SELECT side, 'staff', person FROM both_sides)
WHERE identifier IS NOT NULL
GROUP BY ALL
