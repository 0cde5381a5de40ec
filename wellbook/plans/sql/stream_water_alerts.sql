-- uses: well_months
SELECT idpozo, min(fecha) AS desde, max(fecha) AS hasta, count(*)::INT AS meses,
       max(cut) AS water_cut_max
FROM (SELECT *, water / (oil + water) * 100 AS cut,
             m - row_number() OVER (PARTITION BY idpozo ORDER BY m) AS island
      FROM well_months WHERE oil > 0 AND water > 0 AND cut >= 60)
GROUP BY idpozo, island HAVING count(*) >= 3
