SELECT sheet_name, header, sheets, sheets / sum(sheets) OVER (PARTITION BY sheet_name) AS share, example_sheet_id,
       row_number() OVER (PARTITION BY sheet_name ORDER BY sheets DESC, example_sheet_id) = 1 AS is_usual
FROM (SELECT sheet_name, [title FOR title IN first_row IF title <> ''] AS header,
             count(*) AS sheets, min(sheet_id) AS example_sheet_id
      FROM queue_sheets GROUP BY 1, 2)
