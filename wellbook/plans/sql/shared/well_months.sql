-- uses: filings
SELECT *, round_even(oil * 6.29::DOUBLE + gas * 5886, 0) AS boe,
       min(anio) OVER well AS cohorte, m - min(m) OVER well AS mes_vida,
       m - min(m) FILTER (oil > 0) OVER well AS oil_age
FROM (SELECT * FROM filings
      QUALIFY row_number() OVER (PARTITION BY idpozo, m ORDER BY row_ord) = 1)
WINDOW well AS (PARTITION BY idpozo)
