SELECT q.src_pos AS queue_pos, c.src_pos AS call_pos, q.batch_id, acct_num, bucket, associate, agent, is_promise
FROM queue_entries q JOIN calls c ON c.batch_id = q.batch_id AND c.account = q.acct_num
