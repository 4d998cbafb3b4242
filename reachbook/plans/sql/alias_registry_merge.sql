WITH unseen AS (
    (SELECT 'account' AS kind, account AS real_value FROM both_sides WHERE account IS NOT NULL
     UNION SELECT 'staff', staff_name FROM staff_names)
    EXCEPT SELECT kind, real_value FROM alias_registry
)
SELECT DISTINCT kind, real_value, alias_no, pseudonym, false AS is_new FROM alias_registry
UNION ALL
SELECT *, CASE kind WHEN 'account' THEN 'Acct ' ELSE left(real_value, 2) || '-Agent ' END || alias_no, true
FROM (SELECT *, (SELECT coalesce(max(alias_no), -1) FROM alias_registry r WHERE r.kind = u.kind)
                + row_number() OVER (PARTITION BY kind ORDER BY real_value) AS alias_no
      FROM unseen u)
