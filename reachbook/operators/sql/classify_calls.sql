SELECT src_pos, batch_id, coalesce(acct_id, '') AS acct_id, coalesce(agent, '') AS agent, direction,
       left(coalesce(result_type, ''), 2) AS result_code, is_promise,
       team = 'GC' AS is_gc, team = 'CR' AS is_cr, team = 'HD' AS is_hd
FROM calls
