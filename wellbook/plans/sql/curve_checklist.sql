-- uses: decline_curves
SELECT cohorte, celdas, mes_pico, boe_pico, mes_pico <= 3 AS pico_temprano, aumentos_muestra,
       boe_pico > lag(boe_pico) OVER (ORDER BY cohorte) AS supera_anterior
FROM (SELECT cohorte, count(*) AS celdas, max(boe_prom) AS boe_pico,
             first(mes_vida ORDER BY boe_prom DESC, mes_vida) AS mes_pico,
             count(*) FILTER (pozos_en_muestra > earlier) AS aumentos_muestra
      FROM (SELECT *, lag(pozos_en_muestra) OVER (PARTITION BY cohorte ORDER BY mes_vida) AS earlier
            FROM decline_curves)
      GROUP BY ALL)
