-- uses: table_controls
SELECT tabla, 'todo' AS parte, tabla || '.csv' AS archivo, filas, control
FROM table_controls WHERE tabla <> '07_raw_filtrado'
UNION ALL
SELECT '07_raw_filtrado', coalesce(anio::VARCHAR, 'sin_fecha'), NULL, count(*), coalesce(sum(boe), 0)
FROM facts GROUP BY anio
