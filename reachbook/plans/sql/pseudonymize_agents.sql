SELECT side, src_pos, batch_id, left(r.person, 2) || '-Agent ' || min(n) OVER (PARTITION BY r.person) AS person
FROM (SELECT *, row_number() OVER (ORDER BY side DESC, src_pos) - 1 AS n FROM both_sides) r
