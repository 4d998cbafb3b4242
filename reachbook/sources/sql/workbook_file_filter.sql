SELECT file_id, file_path,
       lower(regexp_extract(ltrim(string_split(file_path, '/')[-1], '.'), '\.([^.]*)$', 1)) AS extension,
       extension IN ('xls', 'xlsx', 'xlsb', 'xlsm') AS accepted
FROM landing_files
