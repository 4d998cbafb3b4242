SELECT sheet_id, row_idx, [nullif(cells[1], ''), nullif(cells[2], ''), nullif(cells[3], '')] AS cells
FROM sheet_rows JOIN raw_sheets USING (sheet_id)
WHERE slot = 'calls' AND row_idx >= 3
