-- uses: facts
SELECT f.source_rank, f.row_ord, f.pozo_id, f.fecha, nullif(f.empresa, '') AS empresa,
       nullif(empresa_grupo, '') AS empresa_grupo, nullif(f.yacimiento, '') AS yacimiento,
       f.petroleo_m3, f.gas_mm3, f.agua_m3, boe, nullif(sigla, '') AS sigla, profundidad,
       make_timestamp(epoch_us(fechaingreso)) AS fechaingreso,
       nullif(observaciones, '') AS observaciones, nullif(notes, '') AS notes
FROM facts f
LEFT JOIN (SELECT 1 AS source_rank, * FROM prod_history) h USING (source_rank, row_ord)
LEFT JOIN (SELECT 4 AS source_rank, * FROM prod_2026) c USING (source_rank, row_ord)
