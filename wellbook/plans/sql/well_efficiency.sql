-- uses: facts
SELECT pozo_id, empresa_grupo, yacimiento, ROUND_TENTH(cut) AS water_cut_prom,
       ROUND_TENTH(ratio) AS gor_prom, petroleo_prom_m3, meses,
       CASE WHEN cut IS NULL THEN 'Sin datos' WHEN water_cut_prom < 30 THEN 'Temprano (<30%)'
            WHEN water_cut_prom < 60 THEN 'Intermedio (30-60%)' ELSE 'Maduro (>60%)'
       END AS etapa_pozo
FROM (SELECT pozo_id, empresa_grupo, yacimiento, avg(water_cut_pct) AS cut, avg(gor) AS ratio,
             avg(petroleo_m3) AS petroleo_prom_m3, count(DISTINCT anio_mes) AS meses
      FROM facts WHERE petroleo_m3 > 0 AND pozo_id IS NOT NULL AND yacimiento IS NOT NULL
      GROUP BY ALL)
