-- uses: facts
WITH parts AS (SELECT *, coalesce(anio::VARCHAR, 'sin_fecha') AS parte FROM facts)
SELECT parte, count(*) AS registros, coalesce(sum(boe), 0) AS boe, count(DISTINCT pozo_id) AS pozos,
       count(DISTINCT empresa_grupo) AS empresas, count(DISTINCT yacimiento) AS yacimientos,
       count(DISTINCT pozo_id) FILTER (parte = first_part) AS pozos_nuevos
FROM (SELECT *, min(parte) OVER (PARTITION BY pozo_id) AS first_part FROM parts)
GROUP BY parte
