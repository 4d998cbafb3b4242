WITH numbered AS (SELECT *, row_number() OVER (ORDER BY side DESC, src_pos) - 1 AS n FROM both_sides)
SELECT 'account' AS kind, account AS real_value, min(n) AS alias_no, 'Acct ' || min(n) AS pseudonym
FROM numbered WHERE account IS NOT NULL GROUP BY account
UNION ALL
SELECT 'staff', person, min(n), left(person, 2) || '-Agent ' || min(n)
FROM numbered WHERE person IS NOT NULL GROUP BY person
