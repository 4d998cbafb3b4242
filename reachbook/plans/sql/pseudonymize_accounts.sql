SELECT side, src_pos, batch_id,
       CASE WHEN r.account IS NOT NULL THEN 'Acct ' || min(n) OVER (PARTITION BY r.account) END AS account
FROM (SELECT *, row_number() OVER (ORDER BY side DESC, src_pos) - 1 AS n FROM both_sides) r
