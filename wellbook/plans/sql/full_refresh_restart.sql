-- uses: table_controls
SELECT * FROM table_controls
