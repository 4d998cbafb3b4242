WITH old AS (
    SELECT acct_num, next_date AS change_date, bucket, associate
    FROM states JOIN queue_days USING (queue_date) WHERE next_date IS NOT NULL
),
new AS (
    SELECT acct_num, queue_date AS change_date, bucket, associate
    FROM states JOIN queue_days USING (queue_date) WHERE day_no > 1
)
SELECT acct_num, change_date,
       CASE WHEN old.bucket IS NULL THEN 'entered' WHEN new.bucket IS NULL THEN 'left'
            WHEN old.bucket <> new.bucket THEN 'moved'
            WHEN old.associate IS DISTINCT FROM new.associate THEN 'reassigned' END AS change_type,
       old.bucket AS old_bucket, new.bucket AS new_bucket, old.associate AS old_associate, new.associate AS new_associate
FROM old FULL JOIN new USING (acct_num, change_date)
WHERE change_type IS NOT NULL
