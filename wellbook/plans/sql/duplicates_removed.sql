-- uses: scoped_reports
SELECT source_rank, source_rank_ganador, pozo_id IS NULL OR fecha IS NULL AS clave_nula,
       count(*) AS eliminados, count(DISTINCT [pozo_id, fecha::VARCHAR]) AS claves,
       sum(petroleo_m3) AS petroleo_m3
FROM (SELECT *, min(source_rank) OVER (PARTITION BY pozo_id, fecha) AS source_rank_ganador
      FROM scoped_reports)
WHERE place > 1 GROUP BY ALL
