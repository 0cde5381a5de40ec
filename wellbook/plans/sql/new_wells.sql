-- uses: well_first_seen
SELECT strftime(primer_mes, '%Y-%m') AS anio_mes_inicio, empresa_grupo, count(*) AS pozos_nuevos
FROM well_first_seen WHERE primer_mes IS NOT NULL GROUP BY ALL
