SELECT sheet_id, header_idx,
       list(content ORDER BY col) FILTER (WHERE row_idx = header_idx) AS header,
       count(DISTINCT row_idx) FILTER (WHERE row_idx > header_idx) AS data_rows
FROM raw_sheets LEFT JOIN complete_rows USING (sheet_id) LEFT JOIN filled_cells USING (sheet_id)
WHERE slot = 'calls'
GROUP BY sheet_id, header_idx
