-- uses: delivered_rows as raw_rows, reports
WITH editions AS (
    SELECT * FROM reports WHERE source_rank = 4 AND pozo_id IS NOT NULL AND fecha IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fuente, pozo_id, fecha ORDER BY row_ord) = 1)
SELECT pozo_id, fecha,
       CASE WHEN a.row_ord IS NULL THEN 'alta' WHEN b.row_ord IS NULL THEN 'baja'
            ELSE 'cambio' END AS cambio,
       a.empresa AS empresa_antes, b.empresa AS empresa_despues, a.petroleo_m3 AS petroleo_antes,
       b.petroleo_m3 AS petroleo_despues, a.gas_mm3 AS gas_antes, b.gas_mm3 AS gas_despues
FROM (FROM editions WHERE fuente = 'prod_2026') a
FULL JOIN (FROM editions WHERE fuente = 'prod_2026_reissue') b USING (pozo_id, fecha)
WHERE a.empresa IS DISTINCT FROM b.empresa OR a.petroleo_m3 <> b.petroleo_m3
   OR a.gas_mm3 <> b.gas_mm3
