-- uses: facts
SELECT pozo_id, empresa_grupo, yacimiento, formacion,
       coalesce(sum(petroleo_m3), 0) AS petroleo_total_m3, coalesce(sum(gas_mm3), 0) AS gas_total_mm3,
       coalesce(sum(boe), 0) AS boe_acumulado, count(DISTINCT anio_mes) AS meses_activo,
       min(fecha) AS primer_mes, max(fecha) AS ultimo_mes
FROM facts WHERE pozo_id IS NOT NULL AND yacimiento IS NOT NULL AND formacion IS NOT NULL
GROUP BY ALL
