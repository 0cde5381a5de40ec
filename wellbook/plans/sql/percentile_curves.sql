-- uses: well_months
SELECT cohorte, mes_vida, count(*) AS pozos_en_muestra, quantile_cont(oil, 0.1) AS petroleo_p10,
       quantile_cont(oil, 0.5) AS petroleo_p50, quantile_cont(oil, 0.9) AS petroleo_p90,
       quantile_cont(gas, 0.1) AS gas_p10, quantile_cont(gas, 0.5) AS gas_p50,
       quantile_cont(gas, 0.9) AS gas_p90
FROM well_months WHERE mes_vida <= 120 GROUP BY ALL HAVING count(*) >= 5
