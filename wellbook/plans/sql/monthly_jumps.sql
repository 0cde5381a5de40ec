-- uses: facts
SELECT *, abs(boe / nullif(boe_anterior, 0) - 1) AS cambio,
       coalesce(cambio > 0.5 OR (boe_anterior = 0 AND boe <> 0), false) AS salto
FROM (SELECT *, lag(anio_mes) OVER (ORDER BY anio_mes) AS mes_anterior,
             lag(boe) OVER (ORDER BY anio_mes) AS boe_anterior
      FROM (SELECT anio_mes, coalesce(sum(boe), 0) AS boe
            FROM facts WHERE fecha IS NOT NULL GROUP BY ALL))
