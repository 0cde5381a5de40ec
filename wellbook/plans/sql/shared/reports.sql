-- uses: parsed_rows
SELECT fuente, has, source_rank, row_ord, nullif(STRIP(pozo_id), '') AS pozo_id, fecha,
       CASE WHEN list_contains(has, 'empresa') THEN CLEAN(empresa) END AS empresa,
       CASE WHEN list_contains(has, 'cuenca') THEN CLEAN(cuenca) END AS cuenca,
       CASE WHEN list_contains(has, 'provincia') THEN CLEAN(provincia) END AS provincia,
       CASE WHEN list_contains(has, 'yacimiento') THEN CLEAN(yacimiento) END AS yacimiento,
       CASE WHEN list_contains(has, 'formacion') THEN CLEAN(formacion) END AS formacion,
       CASE WHEN list_contains(has, 'tipo_recurso') THEN CLEAN(tipo_recurso) END AS tipo_recurso,
       CASE WHEN list_contains(has, 'petroleo_m3') THEN coalesce(volumes[1], 0) END AS petroleo_m3,
       CASE WHEN list_contains(has, 'gas_mm3') THEN coalesce(volumes[2], 0) END AS gas_mm3,
       CASE WHEN list_contains(has, 'agua_m3') THEN coalesce(volumes[3], 0) END AS agua_m3
FROM parsed_rows
