-- uses: scoped_reports
SELECT source_rank, count(*) AS filas_leidas, count(place) AS filas_en_alcance
FROM reports LEFT JOIN scoped_reports USING (source_rank, row_ord) GROUP BY ALL
