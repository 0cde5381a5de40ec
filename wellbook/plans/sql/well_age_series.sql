-- uses: well_months
SELECT idpozo, MONTH_START(m) AS fecha, (start // 12)::INT AS cohorte, (m - start)::INT AS mes_vida,
       boe IS NOT NULL AS informado, boe,
       sum(boe) OVER (PARTITION BY idpozo ORDER BY m) AS boe_acumulado
FROM (SELECT idpozo, min(w.m) AS start, unnest(generate_series(min(w.m), max(w.m))) AS m
      FROM well_months w GROUP BY idpozo)
LEFT JOIN well_months USING (idpozo, m)
