-- uses: csv_headers
SELECT record_id, file_id, h.separador, columnas,
       list_resize(list_transform(cells, lambda c:
           CASE WHEN NOT regexp_full_match(
               c, '|NA|N/A|n/a|#N/A|#N/A N/A|#NA|<NA>|NULL|null|None|-?(NaN|nan|1\.#IND|1\.#QNAN)')
           THEN c END), len(columnas)) AS valores
FROM csv_lines JOIN csv_headers h USING (file_id)
WHERE record_id IS NOT NULL
QUALIFY max(len(cells)) OVER (PARTITION BY file_id) <= len(columnas)
