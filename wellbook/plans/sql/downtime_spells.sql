-- uses: well_months
WITH states AS (
    SELECT idpozo, m, last_m,
           CASE WHEN oil IS NULL THEN 'sin_informe'
                WHEN oil = 0 AND gas = 0 AND water = 0 THEN 'parado' END AS tipo
    FROM (SELECT idpozo, max(w.m) AS last_m, unnest(generate_series(min(w.m), max(w.m))) AS m
          FROM well_months w GROUP BY idpozo)
    LEFT JOIN well_months USING (idpozo, m)),
spells AS (
    SELECT idpozo, tipo, island, last_m, min(m) AS since, max(m) AS until
    FROM (SELECT *, m - row_number() OVER (PARTITION BY idpozo, tipo ORDER BY m) AS island
          FROM states WHERE tipo IS NOT NULL)
    GROUP BY ALL)
SELECT s.idpozo, MONTH_START(since) AS desde, MONTH_START(until) AS hasta, tipo,
       (until - since + 1)::INT AS meses, b.oil AS petroleo_antes, a.oil AS petroleo_despues,
       until = last_m AS abierto
FROM spells s
LEFT JOIN well_months b ON b.idpozo = s.idpozo AND b.m = since - 1
LEFT JOIN well_months a ON a.idpozo = s.idpozo AND a.m = until + 1
