-- uses: facts
SELECT *, boe / nullif(sum(boe) OVER (PARTITION BY anio), 0) * 100 AS cuota_pct,
       boe_alt / nullif(sum(boe_alt) OVER (PARTITION BY anio), 0) * 100 AS cuota_alt_pct,
       rank() OVER (PARTITION BY anio ORDER BY boe DESC)::INT AS puesto,
       rank() OVER (PARTITION BY anio ORDER BY boe_alt DESC)::INT AS puesto_alt
FROM (SELECT anio, empresa_grupo, sum(boe) AS boe,
             sum(round_even(petroleo_m3 * 6.29::DOUBLE + gas_mm3 * 5.886::DOUBLE, 0)) AS boe_alt
      FROM facts WHERE fecha IS NOT NULL GROUP BY ALL)
