SELECT sheet_id, row_idx, workbook_id, sheet_name AS bucket, account_text AS acct_num,
       CASE WHEN regexp_full_match(delinq_text, '-?[0-9]+') THEN TRY_CAST(delinq_text AS INTEGER) END AS delinq,
       queue_date, owner_text AS associate
FROM queue_lines LEFT JOIN parsed_dates USING (date_text)
WHERE account_text IS NOT NULL AND list_has_all(first_row, [account_header, delinq_header, date_header])
