-- uses: reports, reports as named_rows, name_groups, label_crosswalk, well_identity
WITH ids AS (
    SELECT r.*, coalesce(idpozo::VARCHAR,
               CASE WHEN regexp_full_match(pozo_id, '\d+')
                    THEN coalesce(nullif(ltrim(pozo_id, '0'), ''), '0') ELSE upper(pozo_id) END) AS id
    FROM reports r LEFT JOIN label_crosswalk c ON source_rank = 3 AND c.row_ord = r.row_ord
    WHERE pozo_id IS NOT NULL AND r.fecha IS NOT NULL),
placed AS (
    SELECT ids.*, coalesce(pozo_raiz::VARCHAR, id) AS pozo, strftime(fecha, '%Y-%m') AS anio_mes
    FROM ids LEFT JOIN well_identity ON idpozo::VARCHAR = id),
modes AS (
    SELECT pozo, slot, value
    FROM (SELECT pozo, unnest([1, 2, 3, 4]) AS slot,
                 unnest([cuenca, yacimiento, formacion, tipo_recurso]) AS value FROM placed)
    WHERE value NOT IN ('', 'NAN', 'NONE') GROUP BY pozo, slot, value
    QUALIFY row_number() OVER (PARTITION BY pozo, slot ORDER BY count(*) DESC, value) = 1),
wells AS (
    SELECT pozo, min(value) FILTER (slot = 1) AS cuenca, min(value) FILTER (slot = 2) AS yacimiento,
           min(value) FILTER (slot = 3) AS formacion, min(value) FILTER (slot = 4) AS tipo_recurso
    FROM modes GROUP BY pozo)
SELECT pozo, anio_mes, w.cuenca, w.yacimiento, w.formacion, w.tipo_recurso,
       count(*) OVER (PARTITION BY pozo, anio_mes) AS informes, source_rank, row_ord, empresa_grupo,
       petroleo_m3, gas_mm3, agua_m3,
       round_even(petroleo_m3 * 6.29::DOUBLE + gas_mm3 * 5886, 0) AS boe
FROM placed LEFT JOIN wells w USING (pozo) JOIN name_groups ON name = coalesce(empresa, 'NAN')
WHERE coalesce(w.cuenca, w.formacion, w.tipo_recurso) IS NULL
   OR contains(w.cuenca, 'TALMARIN')
      AND coalesce(contains(w.formacion, 'PIZARRA HONDA'), contains(w.tipo_recurso, 'NO CONVENCIONAL'))
QUALIFY row_number() OVER (PARTITION BY pozo, anio_mes ORDER BY source_rank, row_ord) = 1
