-- uses: well_months
WITH stages AS (
    SELECT idpozo, anio,
           CASE WHEN cut IS NULL THEN 'Sin datos' WHEN ROUND_TENTH(cut) < 30 THEN 'Temprano (<30%)'
                WHEN ROUND_TENTH(cut) < 60 THEN 'Intermedio (30-60%)' ELSE 'Maduro (>60%)'
           END AS etapa
    FROM (SELECT idpozo, anio, avg(water / (oil + water) * 100) FILTER (oil > 0 AND water >= 0) AS cut
          FROM well_months GROUP BY ALL))
SELECT n.anio, p.etapa AS etapa_anterior, n.etapa, count(*) AS pozos,
       count(*) / sum(count(*)) OVER (PARTITION BY n.anio, p.etapa) AS proporcion
FROM stages n JOIN stages p ON p.idpozo = n.idpozo AND p.anio = n.anio - 1
GROUP BY n.anio, p.etapa, n.etapa
