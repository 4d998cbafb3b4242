-- Views of the input tables that the SQL definitions share. Each definition is appended to this.
WITH white AS (
    SELECT '[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]' AS space
),
-- Calls with their classes. "account" and "person" are null where the stored text is empty.
calls AS (
    SELECT call_log.*,
           nullif(acct_id, '') AS account,
           nullif(agent, '') AS person,
           CAST(call_ts AS DATE) AS call_date,
           CASE WHEN upper(regexp_replace(action_type, '^' || (SELECT space FROM white) || '+', '')) LIKE 'T%'
                THEN 'OB' ELSE 'IB' END AS direction,
           CASE left(lower(regexp_replace(agent, '^' || (SELECT space FROM white) || '+', '')), 2)
                WHEN 'gc' THEN 'GC' WHEN 'cr' THEN 'CR' ELSE 'HD' END AS team,
           coalesce(result_type LIKE 'PP%', false) AS is_promise
    FROM call_log
),
unique_calls AS (SELECT DISTINCT * EXCLUDE (src_pos, batch_id) FROM calls),
queued AS (
    SELECT * REPLACE (nullif(associate, '') AS associate) FROM queue_entries WHERE acct_num <> ''
),
dated AS (SELECT * FROM queued WHERE queue_date IS NOT NULL),
-- Each dated queue row with each call of its batch and account, or alone if there is none.
pairs AS (
    SELECT q.*, c.src_pos AS call_pos, c.account AS called, c.person, c.direction, c.team,
           coalesce(c.is_promise, false) AS is_promise
    FROM dated q LEFT JOIN calls c ON c.batch_id = q.batch_id AND c.account = q.acct_num
),
states AS (
    SELECT * FROM dated
    QUALIFY row_number() OVER (PARTITION BY acct_num, queue_date ORDER BY src_pos DESC) = 1
),
queue_days AS (
    SELECT queue_date,
           row_number() OVER (ORDER BY queue_date) AS day_no,
           lead(queue_date) OVER (ORDER BY queue_date) AS next_date
    FROM (SELECT DISTINCT queue_date FROM dated)
),
current_batches AS (
    SELECT *, count(*) OVER (PARTITION BY business_date) AS deliveries FROM export_batches
    QUALIFY row_number() OVER (PARTITION BY business_date ORDER BY received_at DESC, batch_id DESC) = 1
),
-- Queue rows with an account, then calls: the order in which pseudonyms are numbered.
both_sides AS (
    SELECT 'queue' AS side, src_pos, batch_id, acct_num AS account, associate AS person FROM queued
    UNION ALL
    SELECT 'calls', src_pos, batch_id, account, person FROM calls
),
staff_names AS (
    SELECT staff_name, count(*) FILTER (WHERE owns) AS queue_rows, count(*) FILTER (WHERE NOT owns) AS calls
    FROM (SELECT associate AS staff_name, true AS owns FROM queue_entries
          UNION ALL SELECT agent, false FROM call_log)
    WHERE staff_name <> '' GROUP BY ALL
),
-- One row per non-blank cell of the sheet archive, with columns counted from 0.
filled_cells AS (
    SELECT * FROM (
        SELECT sheet_id, row_idx, CAST(generate_subscripts(cells, 1) - 1 AS INTEGER) AS col,
               unnest(cells) AS content
        FROM sheet_rows)
    WHERE content <> ''
),
complete_rows AS (
    SELECT sheet_id, min(row_idx) AS header_idx
    FROM (SELECT sheet_id, row_idx, count(*) AS width FROM filled_cells GROUP BY ALL)
    JOIN (SELECT sheet_id, count(DISTINCT col) AS width FROM filled_cells GROUP BY ALL) USING (sheet_id, width)
    GROUP BY ALL
),
queue_sheets AS (
    SELECT s.*, l.sheet_name IS NOT NULL AS known, coalesce(h.cells, []) AS first_row,
           coalesce(l.account_header, 'Acct Number') AS account_header,
           coalesce(l.delinq_header, 'Days Delinquent') AS delinq_header,
           coalesce(l.date_header, 'Current Date') AS date_header
    FROM raw_sheets s
    LEFT JOIN bucket_layouts l ON l.sheet_name = s.sheet_name
    LEFT JOIN sheet_rows h ON h.sheet_id = s.sheet_id AND h.row_idx = 0
    WHERE s.slot = 'queue'
),
queue_lines AS (
    SELECT s.*, r.row_idx, r.cells,
           nullif(r.cells[list_position(first_row, account_header)], '') AS account_text,
           nullif(r.cells[list_position(first_row, delinq_header)], '') AS delinq_text,
           nullif(r.cells[list_position(first_row, date_header)], '') AS date_text,
           nullif(r.cells[list_position(first_row, 'Associate')], '') AS owner_text
    FROM queue_sheets s JOIN sheet_rows r ON r.sheet_id = s.sheet_id AND r.row_idx > 0
),
date_fields AS (
    SELECT date_text, regexp_full_match(t, '\d\d?/\d\d?/\d\d') AS standard,
           CASE WHEN regexp_full_match(t, '\d\d?/\d\d?/\d\d(\d\d)?') THEN [f[3], f[1], f[2]]
                WHEN regexp_full_match(t, '\d{4}-\d\d?-\d\d?( ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)?') THEN f[1:3]
                WHEN regexp_full_match(t, '\d\d?-[A-Za-z]{3}-\d\d') THEN [f[3], f[2], f[1]]
                WHEN regexp_full_match(t, '[A-Za-z]{3} \d\d?, \d{4}') THEN [f[3], f[1], f[2]] END AS ymd
    FROM (SELECT DISTINCT date_text, regexp_extract_all(date_text, '\w+') AS f,
                 regexp_replace(date_text, (SELECT '^' || space || '+|' || space || '+$' FROM white), '', 'g') AS t
          FROM queue_lines)
),
parsed_dates AS (
    SELECT date_text, standard,
           TRY_CAST(
               CASE WHEN length(ymd[1]) = 4 THEN nullif(ymd[1], '0000')
                    WHEN ymd[1] >= '69' THEN '19' || ymd[1] ELSE '20' || ymd[1] END
               || '-' || coalesce(TRY_CAST(ymd[2] AS INTEGER), month(try_strptime(ymd[2], '%b')))
               || '-' || ymd[3] AS DATE) AS queue_date
    FROM date_fields
)
