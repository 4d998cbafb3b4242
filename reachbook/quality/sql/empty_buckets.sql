SELECT sheet_id, workbook_id, sheet_name,
       (SELECT count(DISTINCT row_idx) FROM filled_cells c WHERE c.sheet_id = s.sheet_id AND row_idx > 0) AS other_rows
FROM queue_sheets s
WHERE list_contains(first_row, account_header)
  AND sheet_id NOT IN (SELECT sheet_id FROM queue_lines WHERE account_text IS NOT NULL)
