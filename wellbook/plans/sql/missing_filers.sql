-- uses: grouped_months
SELECT strftime(w.fecha + INTERVAL 1 MONTH, '%Y-%m') AS anio_mes, empresa_grupo,
       count(*) AS pozos_esperados, count(*) - count(n.m) AS pozos_faltantes,
       coalesce(sum(w.oil) FILTER (n.m IS NULL), 0) AS petroleo_faltante_m3,
       count(n.m) = 0 AS sin_entrega
FROM grouped_months w LEFT JOIN well_months n ON n.idpozo = w.idpozo AND n.m = w.m + 1
WHERE w.m < (SELECT max(m) FROM well_months) GROUP BY ALL
