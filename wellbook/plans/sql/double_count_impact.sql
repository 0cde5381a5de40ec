-- uses: scoped_reports
SELECT *, (boe_bruto - boe) / nullif(boe, 0) * 100 AS inflacion_pct
FROM (SELECT year(fecha)::INT AS anio, count(*) AS registros_brutos, sum(r.boe) AS boe_bruto,
             count(*) FILTER (place = 1) AS registros, sum(r.boe) FILTER (place = 1) AS boe,
             count(*) FILTER (in_month = 1) AS registros_por_mes,
             sum(r.boe) FILTER (in_month = 1) AS boe_por_mes
      FROM (SELECT *, row_number() OVER (PARTITION BY pozo_id, year(fecha), month(fecha)
                                         ORDER BY source_rank, row_ord) AS in_month
            FROM scoped_reports WHERE fecha IS NOT NULL) r
      GROUP BY ALL)
