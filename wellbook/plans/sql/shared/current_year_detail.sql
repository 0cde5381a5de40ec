-- uses: facts
-- The last source's rows of the detail table, with the columns that are passed through.
SELECT coalesce(f.anio::VARCHAR, 'sin_fecha') AS parte, f.*, r.periodo, notes
FROM facts f JOIN raw_rows r USING (source_rank, row_ord)
JOIN (SELECT 'prod_2026' AS fuente, row_ord, notes FROM prod_2026
      UNION ALL SELECT 'prod_2026_reissue', row_ord, notes FROM prod_2026_reissue) n
    ON n.fuente = r.fuente AND n.row_ord = f.row_ord
