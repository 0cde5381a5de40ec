-- uses: facts
SELECT yacimiento, empresa_grupo, anio, coalesce(sum(petroleo_m3), 0) AS petroleo_m3,
       coalesce(sum(gas_mm3), 0) AS gas_mm3, coalesce(sum(boe), 0) AS boe,
       count(DISTINCT pozo_id) AS pozos
FROM facts WHERE yacimiento IS NOT NULL AND anio IS NOT NULL GROUP BY ALL
