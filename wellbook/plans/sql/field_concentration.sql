-- uses: field_production
SELECT anio, yacimiento, boe, (row_number() OVER ranked)::INT AS puesto,
       boe / nullif(sum(boe) OVER whole, 0) * 100 AS cuota_pct,
       sum(boe) OVER ranked / nullif(sum(boe) OVER whole, 0) * 100 AS cuota_acumulada_pct,
       grupos, grupo_lider
FROM (SELECT anio, yacimiento, sum(f.boe) AS boe, count(*) AS grupos,
             first(empresa_grupo ORDER BY f.boe DESC, empresa_grupo) AS grupo_lider
      FROM field_production f GROUP BY ALL)
WINDOW whole AS (PARTITION BY anio), ranked AS (PARTITION BY anio ORDER BY boe DESC, yacimiento)
