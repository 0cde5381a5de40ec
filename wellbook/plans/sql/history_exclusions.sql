SELECT CASE WHEN idpozo IS NULL THEN 'sin_pozo'
            WHEN anio IS NULL OR mes IS NULL OR mes NOT BETWEEN 1 AND 12 THEN 'sin_mes'
            WHEN anio < 1900 THEN 'anio_anterior' WHEN anio > 2026 THEN 'anio_posterior'
            ELSE 'incluida' END AS motivo,
       count(*) AS registros, coalesce(sum(FINITE(prod_pet)), 0) AS petroleo_m3
FROM prod_history GROUP BY ALL
