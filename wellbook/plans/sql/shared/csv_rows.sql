-- uses: csv_scan
SELECT 'csv' AS fuente, file_id AS source_rank, record_id AS row_ord, finales AS has,
       valores[list_position(finales, 'pozo_id')] AS pozo_id,
       valores[list_position(finales, 'periodo')] AS periodo,
       valores[list_position(finales, 'anio')] AS anio,
       valores[list_position(finales, 'mes_num')] AS mes_num,
       valores[list_position(finales, 'empresa')] AS empresa,
       valores[list_position(finales, 'cuenca')] AS cuenca,
       valores[list_position(finales, 'provincia')] AS provincia,
       valores[list_position(finales, 'yacimiento')] AS yacimiento,
       valores[list_position(finales, 'formacion')] AS formacion,
       valores[list_position(finales, 'tipo_recurso')] AS tipo_recurso,
       valores[list_position(finales, 'petroleo_m3')] AS petroleo_m3,
       valores[list_position(finales, 'gas_mm3')] AS gas_mm3,
       valores[list_position(finales, 'agua_m3')] AS agua_m3
FROM csv_scan JOIN csv_headers USING (file_id)
