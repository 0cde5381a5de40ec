-- uses: grouped_months
SELECT strftime(fecha, '%Y-%m') AS anio_mes, empresa_grupo, sum(oil) AS petroleo_m3,
       sum(gas) AS gas_mm3, sum(water) AS agua_m3, sum(boe) AS boe, count(*) AS pozos_activos
FROM grouped_months GROUP BY ALL
