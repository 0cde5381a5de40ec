-- uses: filings as named_rows, name_groups
SELECT strftime(start, '%Y-%m') AS anio_mes_inicio, empresa_grupo, count(*) AS pozos_nuevos
FROM (SELECT min(fecha) AS start, arg_min(empresa, row_ord) AS name FROM named_rows GROUP BY idpozo)
JOIN name_groups USING (name) GROUP BY ALL
