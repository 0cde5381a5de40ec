-- uses: well_months
SELECT *, boe / nullif(sum(boe) OVER (PARTITION BY anio_mes), 0) * 100 AS cuota_pct
FROM (SELECT strftime(fecha, '%Y-%m') AS anio_mes, cohorte, count(*) AS pozos,
             count(*) FILTER (w.boe > 0) AS pozos_productivos, sum(w.boe) AS boe
      FROM well_months w GROUP BY ALL)
