WITH entries AS (
    SELECT CLEAN(empresa) AS empresa, make_timestamp(epoch_us(fechaingreso)) AS entered,
           CASE WHEN anio BETWEEN 1900 AND 2026 AND mes BETWEEN 1 AND 12
                THEN printf('%d-%02d', anio, mes) END AS period
    FROM prod_history WHERE fechaingreso IS NOT NULL)
SELECT empresa, min(entered) AS inicio, max(entered) AS fin, count(*) AS registros,
       min(period) AS periodo_desde, max(period) AS periodo_hasta
FROM (SELECT *, count(*) FILTER (entered > earlier + INTERVAL 30 MINUTE)
                    OVER (PARTITION BY empresa ORDER BY entered) AS session
      FROM (SELECT *, lag(entered) OVER (PARTITION BY empresa ORDER BY entered) AS earlier
            FROM entries))
GROUP BY empresa, session
