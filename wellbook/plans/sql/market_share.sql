-- uses: year_coverage
SELECT anio, empresa_grupo, boe,
       round_even(boe / nullif(year_boe, 0) * 100 * 100, 0) / 100 AS market_share_pct, anio_parcial
FROM (SELECT anio, empresa_grupo, coalesce(sum(boe), 0) AS boe,
             sum(sum(boe)) OVER (PARTITION BY anio) AS year_boe
      FROM facts GROUP BY anio, empresa_grupo)
JOIN year_coverage USING (anio)
