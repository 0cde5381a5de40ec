-- uses: reissued_sources as raw_rows, facts
SELECT source_rank, row_ord, pozo_id, fecha, empresa_grupo, yacimiento, petroleo_m3, gas_mm3,
       agua_m3, boe, water_cut_pct, gor
FROM facts
