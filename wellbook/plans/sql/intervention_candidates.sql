-- uses: well_months
SELECT idpozo, ultimo_mes, meses, water_cut_prom,
       CASE WHEN abs(cut_slope) <= 1e-9 THEN 0 ELSE cut_slope END AS water_cut_pendiente, gor_prom,
       CASE WHEN abs(gor_slope) <= 1e-9 THEN 0 ELSE gor_slope END AS gor_pendiente,
       water_cut_prom >= 60 AND cut_slope > 1e-9 AS candidato_agua, gor_slope > 1e-9 AS gor_creciente
FROM (SELECT idpozo, max(fecha) AS ultimo_mes, count(*) AS meses, avg(cut) AS water_cut_prom,
             regr_slope(cut, t) AS cut_slope, avg(gor) AS gor_prom, regr_slope(gor, t) AS gor_slope
      FROM (SELECT *, water / (oil + water) * 100 AS cut, gas * 1000 / oil AS gor,
                   m - max(m) OVER (PARTITION BY idpozo) AS t
            FROM well_months WHERE oil > 0 AND gas >= 0 AND water >= 0)
      WHERE t >= -11 GROUP BY ALL)
WHERE meses >= 6
