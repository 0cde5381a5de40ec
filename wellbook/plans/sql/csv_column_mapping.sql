-- uses: csv_scan
SELECT file_id, posicion::INT AS posicion, nombre, nombre_final,
       nombre_final IN (SELECT canonico FROM column_spellings) AS reconocida,
       count(valores[posicion]) AS con_valor, count(DISTINCT valores[posicion]) AS distintos
FROM (SELECT file_id, generate_subscripts(columnas, 1) AS posicion, unnest(columnas) AS nombre,
             unnest(finales) AS nombre_final FROM csv_headers)
LEFT JOIN csv_scan USING (file_id)
GROUP BY file_id, posicion, nombre, nombre_final
