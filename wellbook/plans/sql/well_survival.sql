-- uses: well_months, covered_month
WITH lives AS (
    SELECT idpozo, cohorte, max(mes_vida) AS life,
           max(m) + 12 <= coalesce((SELECT m FROM covered_month), 0) AS closed
    FROM well_months WHERE boe > 0 GROUP BY idpozo, cohorte)
SELECT *, product(1 - pozos_cerrados / pozos_en_riesgo)
              OVER (PARTITION BY cohorte ORDER BY mes_vida) AS supervivencia
FROM (SELECT cohorte, mes_vida, count(*) FILTER (life >= mes_vida) AS pozos_en_riesgo,
             count(*) FILTER (closed AND life = mes_vida) AS pozos_cerrados
      FROM (SELECT DISTINCT cohorte, life AS mes_vida FROM lives) JOIN lives USING (cohorte)
      GROUP BY ALL)
