-- uses: scoped_reports
SELECT d.source_rank, d.row_ord, pozo_id, fecha, k.source_rank AS source_rank_ganador,
       k.row_ord AS row_ord_ganador, d.petroleo_m3 - k.petroleo_m3 AS dif_petroleo_m3,
       d.gas_mm3 - k.gas_mm3 AS dif_gas_mm3, d.agua_m3 - k.agua_m3 AS dif_agua_m3
FROM scoped_reports d JOIN scoped_reports k USING (pozo_id, fecha)
WHERE d.place > 1 AND k.place = 1
  AND (abs(dif_petroleo_m3) > 0.0005 OR abs(dif_gas_mm3) > 0.0005 OR abs(dif_agua_m3) > 0.0005)
