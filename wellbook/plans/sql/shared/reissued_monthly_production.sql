-- uses: reissued_sources as raw_rows, monthly_production
SELECT * FROM monthly_production
