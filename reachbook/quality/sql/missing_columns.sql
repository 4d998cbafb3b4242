WITH required AS (
    SELECT sheet_id, 0 AS header_idx, unnest([account_header, delinq_header, date_header]) AS missing_header
    FROM queue_sheets
    UNION
    SELECT sheet_id, header_idx,
           unnest(['Acct Id Acc', 'Created By Qcc', 'Call Action Type Qcc', 'Call Result Type Qcc'])
    FROM raw_sheets LEFT JOIN complete_rows USING (sheet_id)
    WHERE slot = 'calls'
)
SELECT sheet_id, missing_header, workbook_id, slot, sheet_name
FROM required r JOIN raw_sheets USING (sheet_id)
WHERE NOT EXISTS (SELECT 1 FROM filled_cells c
                  WHERE c.sheet_id = r.sheet_id AND c.row_idx = r.header_idx AND c.content = r.missing_header)
