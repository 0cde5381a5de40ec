-- uses: market_share
WITH placed AS (
    SELECT *, rank() OVER (PARTITION BY anio ORDER BY boe DESC)::INT AS puesto FROM market_share),
years AS (
    SELECT anio, nullif(sum(boe), 0) AS boe, bool_or(anio_parcial) AS is_partial
    FROM market_share GROUP BY anio),
entries AS (
    SELECT anio, empresa_grupo FROM placed UNION SELECT anio + 1, empresa_grupo FROM placed)
SELECT e.anio, e.empresa_grupo, coalesce(n.boe, 0) / y.boe * 100 AS cuota_pct,
       coalesce(p.boe, 0) / x.boe * 100 AS cuota_anterior_pct,
       cuota_pct - cuota_anterior_pct AS cambio_pp, n.puesto, p.puesto AS puesto_anterior,
       NOT (x.is_partial OR y.is_partial) AS comparable
FROM entries e JOIN years y ON y.anio = e.anio JOIN years x ON x.anio = e.anio - 1
LEFT JOIN placed n ON n.anio = e.anio AND n.empresa_grupo = e.empresa_grupo
LEFT JOIN placed p ON p.anio = e.anio - 1 AND p.empresa_grupo = e.empresa_grupo
