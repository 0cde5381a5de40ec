-- uses: filings
SELECT strftime(fecha, '%Y-%m') AS anio_mes, count(*) AS pozos,
       count(*) - count(early) AS pozos_tardios, count(*) FILTER (early <> final) AS pozos_corregidos,
       coalesce(sum(early), 0) AS petroleo_inicial,
       coalesce(sum(final) FILTER (early IS NULL), 0) AS petroleo_tardio,
       coalesce(sum(final - early), 0) AS correccion, sum(final) AS petroleo_final
FROM (SELECT idpozo, fecha, last(oil ORDER BY entered, row_ord) AS final,
             last(oil ORDER BY entered, row_ord) FILTER (entered < fecha + INTERVAL 2 MONTH) AS early
      FROM filings WHERE entered IS NOT NULL GROUP BY ALL)
GROUP BY ALL
