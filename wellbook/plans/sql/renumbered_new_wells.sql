-- uses: filings, well_identity
SELECT strftime(start, '%Y-%m') AS anio_mes_inicio, count(*) AS numeros_nuevos,
       count(*) FILTER (turn = 1) AS pozos_nuevos, count(*) FILTER (turn > 1) AS renumerados
FROM (SELECT start, row_number() OVER (PARTITION BY pozo_raiz ORDER BY start) AS turn
      FROM (SELECT idpozo, min(fecha) AS start FROM filings GROUP BY ALL)
      JOIN well_identity USING (idpozo))
GROUP BY ALL
