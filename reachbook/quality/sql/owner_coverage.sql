SELECT batch_id, bucket, queue_date, count(*) AS accounts,
       count(*) FILTER (WHERE owners = 0) AS ownerless,
       count(*) FILTER (WHERE owners > 1) AS shared,
       sum(owners)::BIGINT AS owner_total,
       count(*) FILTER (WHERE owners = 0 AND contacts > 0) AS ownerless_reached
FROM (SELECT batch_id, bucket, queue_date, acct_num, count(DISTINCT associate) AS owners, count(called) AS contacts
      FROM pairs GROUP BY ALL)
GROUP BY ALL
