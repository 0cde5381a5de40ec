-- uses: facts
SELECT anio, count(DISTINCT anio_mes) AS meses, count(DISTINCT anio_mes) < 10 AS anio_parcial
FROM facts WHERE anio IS NOT NULL GROUP BY anio
