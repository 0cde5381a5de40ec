-- uses: reports, filings
SELECT r.row_ord, r.sigla, r.fecha, idpozo, date_diff('month', f.fecha, r.fecha)::INT AS meses_atras
FROM (SELECT row_ord, upper(pozo_id) AS sigla, fecha FROM reports WHERE fuente = 'prod_2025') r
LEFT JOIN filings f ON f.sigla = r.sigla AND f.fecha <= r.fecha
WHERE r.fecha IS NOT NULL AND regexp_matches(r.sigla, '[0-9]') AND regexp_matches(r.sigla, '[A-Z]')
QUALIFY row_number() OVER (PARTITION BY r.row_ord ORDER BY m DESC, f.row_ord) = 1
