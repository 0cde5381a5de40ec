-- uses: well_months
WITH readings AS (
    FROM (SELECT idpozo, m, fecha, unnest(['prod_pet', 'prod_gas', 'prod_agua']) AS medida,
                 unnest([oil, gas, water]) AS valor FROM well_months)
    WHERE valor > 0)
SELECT *, CASE WHEN valor > mediana THEN 'pico' ELSE 'caida' END AS tipo
FROM (SELECT r.idpozo, r.fecha, r.medida, r.valor,
             (quantile_disc(n.valor, 0.5) - quantile_disc(-n.valor, 0.5)) / 2 AS mediana,
             count(*)::INT AS vecinos
      FROM readings r JOIN readings n
        ON n.idpozo = r.idpozo AND n.medida = r.medida AND abs(n.m - r.m) BETWEEN 1 AND 3
      GROUP BY ALL)
WHERE vecinos >= 3 AND (valor > 5 * mediana OR valor < mediana / 5)
