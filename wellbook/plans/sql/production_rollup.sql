-- uses: facts
SELECT (4 - bit_count(grouping(anio, provincia, yacimiento, empresa_grupo)))::INT AS nivel,
       anio, provincia, yacimiento, empresa_grupo, sum(petroleo_m3) AS petroleo_m3,
       sum(gas_mm3) AS gas_mm3, sum(boe) AS boe, count(DISTINCT pozo_id) AS pozos
FROM (SELECT * REPLACE (coalesce(provincia, 'NAN') AS provincia,
                        coalesce(yacimiento, 'NAN') AS yacimiento)
      FROM facts WHERE fecha IS NOT NULL)
GROUP BY ROLLUP (anio, provincia, yacimiento, empresa_grupo)
