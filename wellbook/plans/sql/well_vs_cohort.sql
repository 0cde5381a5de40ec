-- uses: well_months
SELECT idpozo, cohorte, count(*) AS meses, sum(oil) AS petroleo_m3,
       sum(expected) AS petroleo_esperado_m3,
       CASE WHEN sum(expected) > 0 THEN sum(oil) / sum(expected) END AS indice
FROM (SELECT *, avg(oil) OVER peers AS expected, count(*) OVER peers AS peer_count
      FROM well_months WHERE mes_vida <= 120
      WINDOW peers AS (PARTITION BY cohorte, mes_vida ROWS BETWEEN UNBOUNDED PRECEDING
                       AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))
WHERE peer_count >= 4 GROUP BY ALL
