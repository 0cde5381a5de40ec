-- uses: well_months
WITH rates AS (
    SELECT idpozo, anio, cohorte, median(oil) FILTER (month(fecha) >= 10) AS rate
    FROM well_months GROUP BY ALL),
years AS (
    SELECT anio, sum(rate) AS closing, coalesce(sum(rate) FILTER (cohorte < anio), 0) AS older,
           coalesce(sum(rate) FILTER (cohorte = anio), 0) AS newer,
           count(*) FILTER (cohorte = anio) AS wells
    FROM rates GROUP BY ALL)
SELECT y.anio, p.closing AS petroleo_inicial_m3, p.closing - y.older AS declinacion_m3,
       y.newer AS aporte_m3, y.wells AS pozos_nuevos,
       CASE WHEN y.newer > 0 THEN declinacion_m3 / (y.newer / y.wells) END AS pozos_necesarios
FROM years y JOIN years p ON p.anio = y.anio - 1
WHERE y.closing IS NOT NULL AND p.closing IS NOT NULL
