-- uses: well_months
SELECT p.cohorte, count(*) AS pozos, avg(p.oil) AS pico_prom_m3,
       avg((1 - l.oil / p.oil) * 100) AS declinacion_prom_pct,
       median((1 - l.oil / p.oil) * 100) AS declinacion_mediana_pct
FROM (SELECT * FROM well_months WHERE mes_vida <= 3
      QUALIFY row_number() OVER (PARTITION BY idpozo ORDER BY oil DESC, m) = 1) p
JOIN well_months l ON l.idpozo = p.idpozo AND l.m = p.m + 12
WHERE p.oil > 0 GROUP BY ALL HAVING count(*) >= 5
