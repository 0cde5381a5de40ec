-- uses: well_months
WITH calendar AS (SELECT unnest(generate_series(min(m), max(m))) AS m FROM well_months),
steps AS (
    SELECT coalesce(n.m, p.m + 1) AS m, n.boe AS now, p.boe AS earlier, n.mes_vida
    FROM well_months n FULL JOIN well_months p ON p.idpozo = n.idpozo AND p.m + 1 = n.m)
SELECT strftime(MONTH_START(m), '%Y-%m') AS anio_mes, coalesce(sum(earlier), 0) AS boe_anterior,
       coalesce(sum(now) FILTER (mes_vida = 0), 0) AS nuevos,
       coalesce(sum(now) FILTER (mes_vida > 0 AND earlier IS NULL), 0) AS reanudados,
       coalesce(sum(now - earlier) FILTER (now > earlier), 0) AS subas,
       coalesce(sum(earlier - now) FILTER (now < earlier), 0) AS bajas,
       coalesce(sum(earlier) FILTER (now IS NULL), 0) AS salidas, coalesce(sum(now), 0) AS boe
FROM calendar LEFT JOIN steps USING (m) GROUP BY m
