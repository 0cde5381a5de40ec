-- uses: facts
SELECT anio_mes, anio, mes, empresa_grupo, ROUND_TENTH(oil) AS petroleo_m3,
       ROUND_TENTH(gas) AS gas_mm3, agua_m3, boe, pozos_activos
FROM (SELECT anio_mes, anio, mes, empresa_grupo, coalesce(sum(petroleo_m3), 0) AS oil,
             coalesce(sum(gas_mm3), 0) AS gas, coalesce(sum(agua_m3), 0) AS agua_m3,
             coalesce(sum(boe), 0) AS boe, count(DISTINCT pozo_id) AS pozos_activos
      FROM facts WHERE fecha IS NOT NULL GROUP BY ALL)
