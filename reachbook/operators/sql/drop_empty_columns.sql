SELECT sheet_id, row_idx, coalesce(used, []) AS kept_columns,
       [nullif(r.cells[place + 1], '') FOR place IN coalesce(used, [])] AS cells
FROM sheet_rows r
LEFT JOIN (SELECT sheet_id, list_sort(list(DISTINCT col)) AS used FROM filled_cells GROUP BY ALL) USING (sheet_id)
