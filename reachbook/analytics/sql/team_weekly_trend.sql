WITH weekly AS (
    SELECT week_start, bucket, listed_team AS team, count(*) FILTER (WHERE p.team = listed_team) AS contacts,
           count(*) FILTER (WHERE p.team = listed_team AND is_promise) AS promises
    FROM (SELECT *, date_trunc('week', queue_date)::DATE AS week_start, unnest(['HD', 'GC', 'CR']) AS listed_team
          FROM pairs JOIN current_batches USING (batch_id)) p
    GROUP BY week_start, bucket, listed_team
)
SELECT w.*, w.contacts / nullif(sum(w.contacts) OVER (PARTITION BY w.week_start, w.bucket), 0) AS contact_share,
       w.contacts - b.contacts AS contacts_change
FROM weekly w LEFT JOIN weekly b ON b.week_start = w.week_start - 7 AND b.bucket = w.bucket AND b.team = w.team
