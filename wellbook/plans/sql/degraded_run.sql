-- uses: last_source as raw_rows, table_controls
SELECT tabla, 'escrita' AS estado, filas, control FROM table_controls
WHERE tabla[1:2] IN ('05', '06', '07', '08')
UNION ALL
SELECT '09_data_quality', 'escrita', count(*), sum(registros_afectados)::DOUBLE FROM quality_report
WHERE chequeo <> 'water_cut_invalido'
UNION ALL SELECT '01_produccion_mensual', 'fallida', NULL, NULL
UNION ALL SELECT '04_eficiencia_pozos', 'fallida', NULL, NULL
UNION ALL
SELECT '02_por_yacimiento', 'escrita', count(*), coalesce(sum(boe), 0) FROM market_share
UNION ALL
SELECT '03_top_pozos', 'escrita', count(*), coalesce(sum(well_boe), 0)
FROM (SELECT sum(boe) AS well_boe FROM facts WHERE pozo_id IS NOT NULL
      GROUP BY pozo_id, empresa_grupo ORDER BY well_boe DESC LIMIT 200)
