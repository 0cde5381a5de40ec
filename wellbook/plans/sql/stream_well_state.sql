-- uses: filings
SELECT idpozo, min(fecha) AS primer_mes, max(fecha) AS ultimo_mes, count(*) AS meses,
       sum(copies)::BIGINT AS informes, sum(oil) AS petroleo_total_m3, sum(gas) AS gas_total_mm3,
       arg_max(oil, m) AS petroleo_ultimo_m3
FROM (SELECT *, count(*) OVER (PARTITION BY idpozo, m) AS copies FROM filings
      QUALIFY row_number() OVER (
          PARTITION BY idpozo, m ORDER BY entered DESC NULLS LAST, row_ord DESC) = 1)
GROUP BY ALL
