-- uses: well_months
SELECT idpozo, min(fecha) AS primer_petroleo, pico_m3, mes_pico,
       CASE WHEN max(oil_age) >= 2 THEN sum(oil) FILTER (oil_age < 3) END AS acum_3m,
       CASE WHEN max(oil_age) >= 11 THEN sum(oil) FILTER (oil_age < 12) END AS acum_12m,
       CASE WHEN max(oil_age) >= 23 THEN sum(oil) FILTER (oil_age < 24) END AS acum_24m,
       min(oil_age) FILTER (oil_age > mes_pico AND oil > 0 AND oil <= pico_m3 / 2) AS mes_mitad
FROM (SELECT *, first_value(oil) OVER best AS pico_m3, first_value(oil_age) OVER best AS mes_pico
      FROM well_months WHERE oil_age >= 0
      WINDOW best AS (PARTITION BY idpozo ORDER BY oil DESC, m))
GROUP BY idpozo, pico_m3, mes_pico
