-- uses: csv_rows as raw_rows, scoped_reports
SELECT file_id, file_name,
       CASE WHEN NOT is_complete THEN 'incompleto' WHEN records = 0 THEN 'vacio'
            WHEN filas_leidas = 0 THEN 'malformado' WHEN filas_en_alcance = 0 THEN 'sin_datos'
            ELSE 'cargado' END AS estado,
       filas_leidas, filas_en_alcance, filas_finales
FROM (
    SELECT *,
           (SELECT count(record_id) FROM csv_lines l WHERE l.file_id = f.file_id) AS records,
           (SELECT count(*) FROM reports WHERE source_rank = file_id) AS filas_leidas,
           (SELECT count(*) FROM scoped_reports WHERE source_rank = file_id) AS filas_en_alcance,
           (SELECT count(*) FROM scoped_reports WHERE source_rank = file_id AND place = 1)
               AS filas_finales
    FROM csv_files f)
