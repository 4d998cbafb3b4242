SELECT sheet_name, count(*) AS sheets, count(DISTINCT workbook_id) AS workbooks,
       count(*) FILTER (WHERE list_has_all(first_row, [account_header, delinq_header, date_header])) AS fitting_sheets
FROM queue_sheets
WHERE NOT known
GROUP BY sheet_name
