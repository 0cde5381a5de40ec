-- uses: reissued_sources as raw_rows, current_year_detail
SELECT * FROM current_year_detail
