-- uses: facts
SELECT source_rank, row_ord, pozo_id, fecha, empresa_grupo, petroleo_m3, gas_mm3, agua_m3, boe
FROM facts
