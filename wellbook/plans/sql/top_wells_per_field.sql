-- uses: well_months
SELECT yacimiento,
       row_number() OVER (PARTITION BY yacimiento ORDER BY boe_acumulado DESC, idpozo)::INT AS puesto,
       idpozo, boe_acumulado, meses_activo,
       CASE WHEN field_boe > 0 THEN boe_acumulado / field_boe * 100 END AS cuota_pct
FROM (SELECT yacimiento, idpozo, sum(boe) AS boe_acumulado, count(*) AS meses_activo,
             sum(sum(boe)) OVER (PARTITION BY yacimiento) AS field_boe
      FROM well_months GROUP BY yacimiento, idpozo)
QUALIFY puesto <= 10
