-- uses: well_months
WITH curves AS (
    SELECT cohorte, mes_vida, avg(oil) AS oil FROM well_months WHERE mes_vida <= 120
    GROUP BY ALL HAVING count(*) >= 5)
SELECT n.cohorte, b.cohorte AS cohorte_base, count(*) AS edades,
       count(*) FILTER (n.oil - b.oil > 1e-6) AS edades_mejor,
       edades_mejor = edades AS siempre_mejor,
       CASE WHEN sum(b.oil) > 0 THEN sum(n.oil) / sum(b.oil) END AS razon
FROM curves n JOIN curves b ON n.mes_vida = b.mes_vida AND n.cohorte > b.cohorte
GROUP BY n.cohorte, b.cohorte
