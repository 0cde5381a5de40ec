-- Each readable file's header (record_id null) and non-blank records, cut into unquoted cells.
WITH headers AS (
    SELECT file_id, regexp_replace(header_text, '^\x{FEFF}', '') AS line
    FROM csv_files WHERE is_complete AND header_text <> ''),
dialects AS (
    SELECT file_id,
           CASE WHEN len(regexp_extract_all(',' || line, ',("[^"]*")*[^,]*')) > 3 THEN ','
                WHEN len(regexp_extract_all(';' || line, ';("[^"]*")*[^;]*')) > 3 THEN ';'
                ELSE ',' END AS d
    FROM headers),
lines AS (
    SELECT file_id, NULL::BIGINT AS record_id, line FROM headers
    UNION ALL
    SELECT file_id, record_id, record_text FROM csv_records WHERE STRIP(record_text) <> '')
SELECT file_id, record_id, d AS separador,
       list_transform(
           CASE d WHEN ',' THEN regexp_extract_all(d || line, ',((?:"[^"]*")*[^,]*)', 1)
                  ELSE regexp_extract_all(d || line, ';((?:"[^"]*")*[^;]*)', 1) END,
           lambda c: CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END) AS cells
FROM lines JOIN dialects USING (file_id)
