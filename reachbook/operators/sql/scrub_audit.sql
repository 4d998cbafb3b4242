WITH teams AS (
    SELECT *, left(staff_name, 2) AS prefix,
           upper(left(lower(regexp_replace(staff_name, (SELECT '^' || space || '+' FROM white), '')), 2)) AS initials
    FROM staff_names
)
SELECT staff_name, prefix, count(*) OVER (PARTITION BY prefix) AS names_sharing,
       CASE WHEN initials IN ('GC', 'CR') THEN initials ELSE 'HD' END AS team_before,
       CASE WHEN upper(prefix) IN ('GC', 'CR') THEN upper(prefix) ELSE 'HD' END AS team_after,
       queue_rows, calls
FROM teams
