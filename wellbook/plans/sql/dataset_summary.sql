-- uses: facts
SELECT min(anio_mes) AS periodo_desde, max(anio_mes) AS periodo_hasta, count(*) AS registros,
       count(DISTINCT pozo_id) AS pozos, count(DISTINCT empresa_grupo) AS empresas,
       count(DISTINCT yacimiento) AS yacimientos
FROM facts
