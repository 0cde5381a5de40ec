-- uses: operator_tenures
WITH lasting AS (FROM operator_tenures WHERE meses >= 3)
SELECT year(b.desde)::INT AS anio, s.empresa_grupo AS grupo_anterior, b.empresa_grupo,
       count(DISTINCT b.idpozo) AS pozos
FROM lasting b ASOF JOIN lasting s ON b.idpozo = s.idpozo AND b.desde > s.desde
WHERE b.empresa_grupo <> s.empresa_grupo GROUP BY ALL
