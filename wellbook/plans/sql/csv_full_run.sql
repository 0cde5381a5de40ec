-- uses: csv_rows as raw_rows, table_controls
SELECT * FROM table_controls
