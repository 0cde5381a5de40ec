-- uses: reissued_sources as raw_rows, facts
SELECT * FROM facts
