WITH compared AS (
    SELECT coalesce(l.pozo_id, e.pozo_id) AS pozo_id, coalesce(l.fecha, e.fecha) AS fecha,
           CASE WHEN e.row_ord IS NULL THEN 'alta' WHEN l.row_ord IS NULL THEN 'baja'
                ELSE 'cambio' END AS cambio,
           concat_ws(',',
               if(e.empresa IS DISTINCT FROM l.empresa, 'empresa', NULL),
               if(e.cuenca IS DISTINCT FROM l.cuenca, 'cuenca', NULL),
               if(e.provincia IS DISTINCT FROM l.provincia, 'provincia', NULL),
               if(e.yacimiento IS DISTINCT FROM l.yacimiento, 'yacimiento', NULL),
               if(e.formacion IS DISTINCT FROM l.formacion, 'formacion', NULL),
               if(e.tipo_recurso IS DISTINCT FROM l.tipo_recurso, 'tipo_recurso', NULL),
               if(e.empresa_grupo IS DISTINCT FROM l.empresa_grupo, 'empresa_grupo', NULL),
               if(e.petroleo_m3 IS DISTINCT FROM l.petroleo_m3, 'petroleo_m3', NULL),
               if(e.gas_mm3 IS DISTINCT FROM l.gas_mm3, 'gas_mm3', NULL),
               if(e.agua_m3 IS DISTINCT FROM l.agua_m3, 'agua_m3', NULL),
               if(e.boe IS DISTINCT FROM l.boe, 'boe', NULL)) AS corrected,
           e.boe AS boe_antes, l.boe
    FROM QUERY(fact_table) e FULL JOIN QUERY(reissued_facts) l
        ON e.pozo_id IS NOT DISTINCT FROM l.pozo_id AND e.fecha IS NOT DISTINCT FROM l.fecha)
SELECT pozo_id, fecha, cambio, if(cambio = 'cambio', corrected, NULL) AS columnas, boe_antes, boe
FROM compared WHERE cambio <> 'cambio' OR corrected <> ''
