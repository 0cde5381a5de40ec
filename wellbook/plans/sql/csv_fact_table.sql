-- uses: csv_rows as raw_rows, facts
SELECT * RENAME (source_rank AS file_id, row_ord AS record_id) FROM facts
