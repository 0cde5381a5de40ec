-- uses: facts
SELECT cohorte, mes_vida, pozos_en_muestra, ROUND_TENTH(oil) AS petroleo_prom_m3,
       ROUND_TENTH(gas) AS gas_prom_mm3, round_even(mean_boe * 10, 0) / 10 AS boe_prom
FROM (SELECT year(start)::INT AS cohorte, date_diff('month', start, fecha)::INT AS mes_vida,
             count(DISTINCT pozo_id) AS pozos_en_muestra, avg(petroleo_m3) AS oil,
             avg(gas_mm3) AS gas, avg(boe) AS mean_boe
      FROM (SELECT *, min(fecha) OVER (PARTITION BY pozo_id) AS start
            FROM facts WHERE pozo_id IS NOT NULL AND fecha IS NOT NULL)
      GROUP BY ALL)
WHERE pozos_en_muestra >= 5 AND mes_vida <= 120
