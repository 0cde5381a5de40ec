SELECT coalesce(strftime(entered, '%Y-%m-%d'), 'sin_fecha') AS dia, count(*) AS registros,
       count(*) FILTER (FINITE(prod_pet) < 0) + count(*) FILTER (FINITE(prod_gas) < 0)
           + count(*) FILTER (FINITE(prod_agua) < 0) AS produccion_negativa,
       count(*) FILTER (period > entered) AS fecha_futura, count(*) - count(period) AS fecha_invalida,
       count(*) FILTER (CLEAN(empresa) IN ('', 'NAN', 'NONE')) AS sin_empresa,
       count(*) - count(idpozo) AS sin_pozo_id
FROM (SELECT *, make_timestamp(epoch_us(fechaingreso))::DATE AS entered,
             CASE WHEN anio BETWEEN 1000 AND 9999 AND mes BETWEEN 1 AND 12
                  THEN make_date(anio, mes, 1) END AS period
      FROM prod_history)
GROUP BY ALL
