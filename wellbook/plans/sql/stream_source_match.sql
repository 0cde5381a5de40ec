-- uses: reports
SELECT h.row_ord AS row_ord_historico, a.row_ord AS row_ord_anual, pozo_id, fecha,
       h.petroleo_m3 AS petroleo_historico, a.petroleo_m3 AS petroleo_anual,
       abs(h.petroleo_m3 - a.petroleo_m3) <= 0.0005 AND abs(h.gas_mm3 - a.gas_mm3) <= 0.0005
           AND abs(h.agua_m3 - a.agua_m3) <= 0.0005 AS coincide
FROM reports h JOIN reports a USING (pozo_id, fecha)
WHERE h.source_rank = 1 AND a.source_rank = 2
