-- uses: quality_report
SELECT * FROM quality_report WHERE registros_afectados > 0
