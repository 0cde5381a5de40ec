-- uses: csv_rows as raw_rows, scoped_reports
SELECT source_rank AS file_id, coalesce(strftime(fecha, '%Y-%m'), 'sin_fecha') AS anio_mes,
       count(*) AS registros, count(DISTINCT pozo_id) AS pozos,
       coalesce(sum(petroleo_m3), 0) AS petroleo_m3, coalesce(sum(gas_mm3), 0) AS gas_mm3
FROM scoped_reports GROUP BY ALL
