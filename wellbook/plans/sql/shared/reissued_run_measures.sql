-- uses: reissued_sources as raw_rows, run_measures
SELECT * FROM run_measures
