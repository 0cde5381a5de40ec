-- uses: scoped_reports
SELECT fuente, r.cuenca, r.formacion, r.tipo_recurso, place IS NOT NULL AS en_alcance,
       count(*) AS registros
FROM raw_rows r LEFT JOIN scoped_reports USING (source_rank, row_ord)
GROUP BY ALL
