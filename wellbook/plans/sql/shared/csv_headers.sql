-- uses: csv_lines
-- Each readable file's column names before and after applying the spellings one by one.
WITH RECURSIVE spellings AS (
    SELECT *, row_number() OVER (ORDER BY spelling_id) AS step FROM column_spellings),
renaming AS (
    SELECT file_id, separador, columnas, columnas AS finales, 0::BIGINT AS step
    FROM (SELECT *, list_transform(cells, lambda c: lower(STRIP(c))) AS columnas
          FROM csv_lines WHERE record_id IS NULL)
    UNION ALL
    SELECT file_id, separador, columnas,
           CASE WHEN list_contains(finales, canonico) THEN finales
                ELSE list_transform(finales, lambda c, i:
                         CASE WHEN i = list_position(finales, variante) THEN canonico ELSE c END)
           END, s.step
    FROM renaming r JOIN spellings s ON s.step = r.step + 1)
SELECT * EXCLUDE (step) FROM renaming WHERE step = (SELECT count(*) FROM spellings)
