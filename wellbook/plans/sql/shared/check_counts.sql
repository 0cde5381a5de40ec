-- uses: flagged_rows, monthly_jumps
SELECT chequeo, count(*) AS cases
FROM (SELECT chequeo FROM flagged_rows
      UNION ALL SELECT 'salto_mensual_brusco' FROM monthly_jumps WHERE salto)
GROUP BY ALL
