-- uses: filings as named_rows, name_groups
-- The counts that approx_well_counts estimates.
SELECT coalesce(month, anio::VARCHAR, '*') AS periodo, coalesce(empresa_grupo, '*') AS grupo,
       count(*) AS registros, count(DISTINCT idpozo) AS pozos
FROM (SELECT *, strftime(fecha, '%Y-%m') AS month FROM named_rows JOIN name_groups ON name = empresa)
GROUP BY GROUPING SETS ((month, empresa_grupo), (anio, empresa_grupo), (anio), (empresa_grupo), ())
