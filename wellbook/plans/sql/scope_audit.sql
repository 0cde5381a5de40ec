-- uses: reports
SELECT source_rank, motivo, motivo IN ('sin_columnas', 'formacion', 'tipo_recurso') AS en_alcance,
       count(*) AS registros, count(DISTINCT pozo_id) AS pozos, sum(petroleo_m3) AS petroleo_m3
FROM (SELECT *, CASE WHEN fuente = 'prod_2026' THEN 'sin_columnas'
                     WHEN NOT contains(cuenca, 'TALMARIN') THEN 'otra_cuenca'
                     WHEN contains(formacion, 'PIZARRA HONDA') THEN 'formacion'
                     WHEN formacion NOT IN ('', 'NAN', 'NONE') THEN 'otra_formacion'
                     WHEN contains(tipo_recurso, 'NO CONVENCIONAL') THEN 'tipo_recurso'
                     ELSE 'sin_evidencia' END AS motivo
      FROM reports)
GROUP BY ALL
