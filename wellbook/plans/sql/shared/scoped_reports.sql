-- uses: reports
SELECT * EXCLUDE (fuente, has),
       round_even(petroleo_m3 * 6.29::DOUBLE + gas_mm3 * 5886, 0) AS boe,
       row_number() OVER (PARTITION BY pozo_id, fecha ORDER BY source_rank, row_ord) AS place
FROM reports
WHERE (NOT list_contains(has, 'cuenca') OR contains(cuenca, 'TALMARIN'))
  AND CASE WHEN list_contains(has, 'formacion') THEN
               contains(formacion, 'PIZARRA HONDA')
               OR (formacion IN ('', 'NAN', 'NONE') AND contains(tipo_recurso, 'NO CONVENCIONAL'))
           WHEN list_contains(has, 'tipo_recurso') THEN contains(tipo_recurso, 'NO CONVENCIONAL')
           ELSE true END
