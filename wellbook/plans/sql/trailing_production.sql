-- uses: facts
WITH dated AS (SELECT *, anio * 12 + mes AS m FROM facts WHERE fecha IS NOT NULL)
SELECT *, CASE WHEN boe_anio_anterior > 0
               THEN (boe - boe_anio_anterior) / boe_anio_anterior * 100 END AS interanual_pct
FROM (SELECT t.empresa_grupo, t.anio_mes, sum(d.boe) FILTER (d.m = t.m) AS boe,
             sum(d.boe) FILTER (d.anio = t.anio) AS boe_anio,
             sum(d.boe) FILTER (d.m > t.m - 12) AS boe_12m,
             count(DISTINCT pozo_id) FILTER (d.m > t.m - 12) AS pozos_12m,
             sum(d.boe) FILTER (d.m = t.m - 12) AS boe_anio_anterior
      FROM (SELECT DISTINCT empresa_grupo, anio_mes, anio, m FROM dated) t
      JOIN dated d ON d.empresa_grupo = t.empresa_grupo AND d.m BETWEEN t.m - 12 AND t.m
      GROUP BY ALL)
