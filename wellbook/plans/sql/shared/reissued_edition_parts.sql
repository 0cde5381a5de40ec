-- uses: reissued_sources as raw_rows, edition_parts
SELECT * FROM edition_parts
