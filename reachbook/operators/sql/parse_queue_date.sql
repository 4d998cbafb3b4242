SELECT sheet_id, row_idx, date_text, queue_date,
       CASE WHEN queue_date IS NULL THEN 'failed' WHEN standard THEN 'standard' ELSE 'fallback' END AS status
FROM queue_lines JOIN parsed_dates USING (date_text)
