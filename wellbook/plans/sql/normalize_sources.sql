-- uses: reports
SELECT * EXCLUDE (fuente, has) FROM reports
