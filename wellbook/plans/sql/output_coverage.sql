-- uses: facts
SELECT tabla, source_rank, count(*) AS registros, sum(boe) AS boe,
       count(*) FILTER (lost) AS registros_perdidos, coalesce(sum(boe) FILTER (lost), 0) AS boe_perdido
FROM (SELECT source_rank, boe,
             unnest(['01_produccion_mensual', '02_por_yacimiento', '03_top_pozos',
                     '04_eficiencia_pozos', '05_market_share', '06_nuevos_pozos',
                     '08_declinacion_cohortes']) AS tabla,
             unnest([d, d OR y, w OR y OR f, w OR y, d, w OR d, w OR d]) AS lost
      FROM (SELECT *, fecha IS NULL AS d, pozo_id IS NULL AS w, yacimiento IS NULL AS y,
                   formacion IS NULL AS f FROM facts))
GROUP BY ALL
