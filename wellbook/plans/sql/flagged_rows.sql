-- uses: facts
SELECT source_rank, row_ord, test[1] AS chequeo, test[2] AS columna, test[3] AS severidad,
       pozo_id, fecha
FROM (SELECT *, unnest([
          CASE WHEN petroleo_m3 < 0 THEN ['produccion_negativa', 'petroleo_m3', 'alta'] END,
          CASE WHEN gas_mm3 < 0 THEN ['produccion_negativa', 'gas_mm3', 'alta'] END,
          CASE WHEN agua_m3 < 0 THEN ['produccion_negativa', 'agua_m3', 'alta'] END,
          CASE WHEN fecha > DATE '2026-06-30' THEN ['fecha_futura', 'fecha', 'alta'] END,
          CASE WHEN fecha IS NULL THEN ['fecha_invalida', 'fecha', 'media'] END,
          CASE WHEN coalesce(empresa, '') IN ('', 'NAN', 'NONE')
               THEN ['sin_empresa', 'empresa', 'media'] END,
          CASE WHEN pozo_id IS NULL THEN ['sin_pozo_id', 'pozo_id', 'alta'] END,
          CASE WHEN water_cut_pct < 0 OR water_cut_pct > 100
               THEN ['water_cut_invalido', 'water_cut_pct', 'baja'] END]) AS test
      FROM facts)
WHERE test IS NOT NULL
