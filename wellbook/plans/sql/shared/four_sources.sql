-- uses: delivered_rows
SELECT * FROM delivered_rows WHERE fuente <> 'prod_2026_reissue'
